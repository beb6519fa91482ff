"""The main text of web pages, found by inducing one wrapper per host from all its pages.

The pages of a host share a template. Each page's element tree is aligned with the host's most common one by simple
tree matching, and what stands at each template node is compared over all pages: text that stays the same belongs to
the template, and slots whose text varies hold content. The template's region with most of the varying text is the
article; each page then gives up what stands in that region. Elements that say what they are, such as `nav`, `form` or
a class `advert`, are never content.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.llm.arrays import blocks
from incrementum.llm.storage import stored

# A node of the template is constant when nine in ten of at least five different pages agree on its text.
CONSTANT_SHARE = 0.9
CONSTANT_PAGES = 5
# The region narrows to a child that holds this share of the text.
REGION_SHARE = 0.7

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
PARAGRAPH_LIKE = frozenset("p h1 h2 h3 h4 h5 h6".split())
# A start tag on the left ends an open element on the right, up to one that encloses such elements.
ENDS_OPEN = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "thead": ("tr", "td", "th"), "tbody": ("thead", "tbody", "tr", "td", "th"), "tfoot": ("tbody", "tr", "td", "th"),
}
ENCLOSES = frozenset("ul ol dl table select".split())
NEVER_CONTENT = frozenset("head nav footer aside form button select iframe object svg dialog menu noscript template canvas audio video".split())
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar cookie cookies consent gdpr notice notices popup modal"
    " newsletter subscribe subscription menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus respond replies share sharing social related".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
LANDMARKS = frozenset(("article", "main"))

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|xmp)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?(?=[\s/]|\Z)", re.IGNORECASE)


@lru_cache(maxsize=10_000)
def label_of(tag: str, attributes: str) -> tuple[str, bool]:
    """A node's label, its tag with its class names, and whether tag or attributes rule it out as content."""
    names, out = [], tag in NEVER_CONTENT
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id"):
            names += [re.sub(r"\d+", "0", n) for n in value.split()]
        out |= name == "role" and value in ROLES
        out |= name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value) is not None)
    marked = tag not in LANDMARKS and tag not in ("html", "body") and any(w in MARKS for n in names for w in re.split(r"[^a-z]+", n))
    return ".".join([tag, *names]), out or marked


class Page:
    """A page's block elements in page order, and its runs of text with the element and link length of each."""

    def __init__(self, source: str):
        self.label, self.parent, self.out = ["#page"], [-1], [False]
        self.texts: list[tuple[int, str, int]] = []
        stack = [("#page", 0)]  # open elements with their block element
        links = at = 0
        run: list[str] = []
        linked = 0

        def finish() -> None:
            nonlocal linked
            if run and (text := " ".join(html.unescape("".join(run)).split())):
                self.texts.append((stack[-1][1], text, linked))
            run.clear()
            linked = 0

        def close(depth: int) -> None:
            nonlocal links
            while len(stack) > depth:
                tag, node = stack[-1]
                if node != stack[-2][1]:
                    finish()
                links -= tag == "a"
                stack.pop()

        for token in TOKEN.finditer(source):
            if token.start() > at:
                run.append(source[at : token.start()])
                linked += links and token.start() - at
            at = token.end()
            if (tag := token["tag"]) is None:
                continue
            tag = tag.lower()
            if tag in VOID:
                run.append(" ")
                if tag == "hr":
                    finish()
            elif token["end"]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        close(depth)
                        break
                    if tag in INLINE and stack[depth][0] not in INLINE:
                        break
            else:
                if tag not in INLINE:
                    ended = ENDS_OPEN.get(tag, ())
                    for depth in range(len(stack) - 1, 0, -1):
                        name = stack[depth][0]
                        if name in PARAGRAPH_LIKE or name in ended:
                            close(depth)
                        elif name not in INLINE and not (ended and name not in ENCLOSES):
                            break
                label, out = label_of(tag, token["attributes"])
                if tag in INLINE and not out:
                    stack.append((tag, stack[-1][1]))
                else:
                    finish()
                    if tag in LANDMARKS:  # a wrapper around the article isn't ruled out by its class
                        for name, node in stack:
                            self.out[node] &= name in NEVER_CONTENT
                    elif tag == "header":  # an article's own header has its title
                        out |= not any(name in LANDMARKS for name, _ in stack)
                    self.label.append(label)
                    self.parent.append(stack[-1][1])
                    self.out.append(out)
                    stack.append((tag, len(self.label) - 1))
                links += tag == "a"
        run.append(source[at:])
        close(1)
        finish()
        for node in range(1, len(self.label)):
            self.out[node] |= self.out[self.parent[node]]

    def tree(self) -> tuple[str, list[int]]:
        """The element tree with siblings of equal shape as one, written as depths and labels, and each element's node in it."""
        children = defaultdict(list)
        for node in range(1, len(self.label)):
            children[self.parent[node]].append(node)
        shape = [0] * len(self.label)
        for node in range(len(self.label) - 1, -1, -1):
            shape[node] = hash((self.label[node], *dict.fromkeys(shape[c] for c in children[node])))
        place, written, known = [0] * len(self.label), [], {}
        todo = [(0, 0, -1)]
        while todo:
            node, depth, parent = todo.pop()
            place[node] = known.setdefault((parent, shape[node]), len(written))
            if place[node] == len(written):
                written.append(f"{depth}{self.label[node]}")
            todo += [(c, depth + 1, place[node]) for c in reversed(children[node])]
        return " ".join(written), place


@lru_cache(maxsize=2_000)
def read_tree(written: str) -> tuple[list[str], list[int], list[int], list[list[int]]]:
    """Labels, depths, parents and children of a written tree."""
    labels, depths, parents, children, path = [], [], [], [], []
    for node, (depth, label) in enumerate(re.findall(r"(\d+)(\S+)", written)):
        depth = int(depth)
        del path[depth:]
        labels.append(label), depths.append(depth), parents.append(path[-1] if path else -1), children.append([])
        if path:
            children[path[-1]].append(node)
        path.append(node)
    return labels, depths, parents, children


@lru_cache(maxsize=2_000)
def match_trees(page: str, template: str) -> dict[int, int]:
    """Simple tree matching: the largest set of node pairs with equal labels that keeps parents and the order of siblings."""
    label_a, depth_a, _, below_a = read_tree(page)
    label_b, depth_b, _, below_b = read_tree(template)
    alike = defaultdict(list)
    for j, key in enumerate(zip(depth_b, label_b, strict=True)):
        alike[key].append(j)
    size: dict[tuple[int, int], int] = {}
    tables = {}
    for i in range(len(label_a) - 1, -1, -1):
        for j in alike[depth_a[i], label_a[i]]:
            rows = [[0] * (len(below_b[j]) + 1)]
            for a in below_a[i]:
                last, row = rows[-1], [0]
                for k, b in enumerate(below_b[j]):
                    row.append(max(last[k + 1], row[k], last[k] + size.get((a, b), 0)))
                rows.append(row)
            tables[i, j] = rows
            size[i, j] = rows[-1][-1] + 1
    matched, todo = {}, [(0, 0)]
    while todo:
        i, j = todo.pop()
        matched[i] = j
        rows = tables[i, j]
        m, n = len(below_a[i]), len(below_b[j])
        while m and n:
            if rows[m][n] == rows[m - 1][n]:
                m -= 1
            elif rows[m][n] == rows[m][n - 1]:
                n -= 1
            else:
                m, n = m - 1, n - 1
                todo.append((below_a[i][m], below_b[j][n]))
    return matched


def region(tree: str, weight: dict[int, float]) -> set[int]:
    """The nodes of the narrowest part of a tree that holds most of the weight; an article is not narrowed further."""
    labels, _, parents, children = read_tree(tree)
    total = [weight.get(n, 0.0) for n in range(len(labels))]
    for node in range(len(labels) - 1, 0, -1):
        total[parents[node]] += total[node]
    top = 0
    while labels[top].split(".")[0] != "article":
        best = max((c for c in children[top] if children[c]), key=lambda c: (total[c], -c), default=None)
        if best is None or total[best] <= 0 or total[best] < REGION_SHARE * total[top]:
            break
        top = best
    inside = {top}
    for node in range(top + 1, len(labels)):
        if parents[node] in inside:
            inside.add(node)
    return inside


class Wrapper:
    """What the pages of a host have shown about the nodes of its template."""

    def __init__(self, tree: str, nodes: list[dict]):
        self.tree = tree
        self.constant = {n["node"] for n in nodes if n["pages"] >= CONSTANT_PAGES and n["agree"] >= CONSTANT_SHARE * n["pages"]}
        self.inside = region(tree, {n["node"]: n["chars"] - n["linked"] for n in nodes if n["node"] not in self.constant})

    def text(self, page: Page) -> str:
        written, place = page.tree()
        matched = match_trees(written, self.tree)
        inside, parents = self.inside, read_tree(written)[2]
        own = None
        if not any(j in inside for j in matched.values()):  # the page has another layout
            own = region(written, page_weight(page, place))
        kept = []
        for node, text, _ in page.texts:
            at = place[node]
            if page.out[node] or matched.get(at) in self.constant:
                continue
            title = page.label[node].split(".")[0] == "h1"
            if own is None:
                while at not in matched:
                    at = parents[at]
                if title or matched[at] in inside:
                    kept.append(text)
            elif title or at in own:
                kept.append(text)
        return "\n".join(kept)


def page_weight(page: Page, place: list[int]) -> dict[int, float]:
    weight: dict[int, float] = defaultdict(float)
    for node, text, linked in page.texts:
        if not page.out[node]:
            weight[place[node]] += len(text) - linked
    return weight


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's tree and, for its nodes with text that may be content, text, length and link length."""
    schema = pa.schema(
        [("host", pa.string()), ("tree", pa.string()), ("nodes", pa.list_(pa.struct([("place", pa.int32()), ("text", pa.string()), ("chars", pa.int64()), ("linked", pa.int64())])))]
    )
    for batch in blocks(batches, 1):
        rows = []
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            page = Page(source or "")
            tree, place = page.tree()
            nodes: dict[int, list] = {}
            for node, text, linked in page.texts:
                if not page.out[node]:
                    known = nodes.setdefault(place[node], [[], 0, 0])
                    known[0].append(text)
                    known[1] += len(text)
                    known[2] += linked
            rows.append({"host": host, "tree": tree, "nodes": [{"place": p, "text": "\n".join(t), "chars": c, "linked": k} for p, (t, c, k) in nodes.items()]})
        yield pa.RecordBatch.from_pylist(rows, schema)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The template node of each page node, where there is one."""
    for batch in batches:
        trees, templates, nodes = (c.to_pylist() for c in batch.columns[1:])
        rows = [
            (host, matched[n["place"]], n["digest"], n["chars"], n["linked"])
            for host, tree, template, found in zip(batch.column(0).to_pylist(), trees, templates, nodes, strict=True)
            for matched in [match_trees(tree, template)] for n in found if n["place"] in matched
        ]
        columns = [*zip(*rows, strict=True)] or [[]] * 5
        types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "node", "digest", "chars", "linked"])


def wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: its most common tree as template, and per template node what all its pages have there.

    `pages` has host and html. Pages of a host with the same text count once, so copies don't make an article look
    like a template.
    """
    seen = pages.mapInArrow(_seen, "host string, tree string, nodes array<struct<place int, text string, chars bigint, linked bigint>>")
    digests = F.transform("nodes", lambda n: F.struct(n["place"], F.xxhash64(n["text"]).alias("digest"), n["chars"], n["linked"]))
    seen = stored(seen.select("host", "tree", digests.alias("nodes")), "page-trees")
    trees = seen.groupBy("host", "tree").agg(F.count("*").alias("n"))
    templates = stored(trees.groupBy("host").agg(F.max(F.struct("n", "tree"))["tree"].alias("template")), "page-templates")
    different = seen.dropDuplicates(["host", "tree", "nodes"]).join(templates, "host").select("host", "tree", "template", "nodes")
    found = different.mapInArrow(_aligned, "host string, node int, digest bigint, chars bigint, linked bigint")
    texts = found.groupBy("host", "node", "digest").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    nodes = texts.groupBy("host", "node").agg(
        F.sum("n").alias("pages"), F.max("n").alias("agree"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")
    )
    listed = nodes.groupBy("host").agg(F.collect_list(F.struct("node", "pages", "agree", "chars", "linked")).alias("slots"))
    return templates.join(listed, "host", "left")


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, Wrapper] = {}
    for batch in blocks(batches, 2):
        texts = []
        for host, source, template, slots in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "template", "slots")), strict=True):
            if host not in known:
                if len(known) > 1_000:
                    known.clear()
                known[host] = Wrapper(template, slots or [])
            texts.append(known[host].text(Page(source or "")))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """The main text of every page: page_id, url and text, one row per input row.

    Blocks of text follow each other in page order, one per line, with character references decoded and white space
    inside them reduced to single spaces. A null or empty page has an empty text. Pages without a url form one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(source).alias("html"), host.alias("host"))
    templates = stored(wrappers(rows.select("host", "html")), "page-wrappers")
    joined = rows.join(templates, "host").select("page_id", "url", "html", "host", "template", "slots")
    return joined.mapInArrow(_extracted, "page_id long, url string, text string")
