"""The main text of web pages, by composite text density.

Every element gets a density: characters per tag, lowered where much of the text is links. Running text is
dense and navigation is not, so the element whose children have the largest densities in sum holds the
article. The lowest density on the way from it up to the body is the threshold for other parts of the page
to count as content too. Where that leads to the whole body, only lists of links are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame

from souk.llm.batches import map_batches

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>""", re.S)
NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {name: re.compile(f"</{name}\\b", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe")}
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
             "tfoot th thead tr ul".split())
#: What an opening tag closes without an end tag, and where the search for it stops.
IMPLIED = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "option": ({"option"}, {"select"})}
#: Elements, and words in an element's class, id or role, that mark what is not the article.
ASIDE_TAGS = set("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg "
                 "template textarea title".split())
ASIDE_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
                  "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup "
                  "promo promoted related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
KEPT = {"html", "body", "main", "article"}
#: Words that make a class describe the page around an element, or the absence of something.
QUALIFYING = {"has", "no", "with", "without", "free"}


def _set_aside(tag: str, attributes: str, within_article: bool) -> str | None:
    """Whether an element is surely not the article ("yes"), or only if it holds little of the page ("small")."""
    if tag in ASIDE_TAGS or tag == "header" and not within_article:
        return "yes"
    found = None
    for name, value in NAMED.findall(attributes) if attributes and tag not in KEPT else ():
        if name.lower() == "hidden" or name.lower() == "aria-hidden" and "true" in value.lower():
            return "yes"
        for part in value.lower().strip("\"'").split():
            words = set(re.split(r"[^a-z]+", part))
            if part in ASIDE_WORDS or part == "header" and not within_article:
                return "yes"
            if (words & ASIDE_WORDS or "header" in words and not within_article) and not words & QUALIFYING:
                found = "small"
    return found


class Page:
    """The block elements of a page in order, without what is set aside, and the pieces of text each one holds.

    Inline elements only add to the tag and link counts of the block they stand in.
    """

    def __init__(self, source: str, spared: frozenset[int] = frozenset()):
        self.spared, self.doubtful = spared, {}  # where elements start in the source, and the text in those set aside by a class like "share-buttons"
        self.tags, self.parents, self.pieces = ["#page"], [0], []  # a piece: (element, block, text, in a link)
        self.inner, self.links = [1], [0]  # tags and link tags of each element
        self.block = 0
        self.open = [("#page", 0, False, False)]  # tag, element, in a link, in the article; element -1: set aside, -2 - n: doubtful element at n
        self.count = Counter()  # of open tags
        at = 0
        while match := TAG.search(source, at):
            self._text(source[at:match.start()])
            at = match.end()
            if tag := (match[2] or "").lower():
                if match[1]:
                    self._end(tag)
                else:
                    self._start(tag, match[3], match.start())
                    if tag in RAW and (close := RAW[tag].search(source, at)):
                        at = close.start()
                    elif tag in RAW:
                        at = len(source)
        self._text(source[at:])

    def _text(self, text: str) -> None:
        _, element, in_link, _ = self.open[-1]
        if text and element >= 0:
            self.pieces.append((element, self.block, html.unescape(text), in_link))
        elif element < -1:
            self.doubtful[-2 - element] += len(text.strip())

    def _cut(self, depth: int) -> None:
        self.count.subtract(entry[0] for entry in self.open[depth:])
        del self.open[depth:]

    def _close(self, names: set[str], stops: set[str]) -> None:
        if not any(self.count[name] for name in names):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name in names:
                self._cut(depth)
                self.block += 1
                return
            if name in stops:
                return

    def _start(self, tag: str, attributes: str, at: int) -> None:
        if tag in BLOCKS:
            self._close({"p"}, {"table", "td", "th", "caption", "button", "object"})
            self.block += 1
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        _, parent, in_link, in_article = self.open[-1]
        element = parent
        if tag == "br":
            self._text(" ")
        aside = _set_aside(tag, attributes, in_article) if parent >= 0 else None
        if aside == "yes":
            element = -1
        elif aside and at not in self.spared:
            element = -2 - at
            self.doubtful[at] = 0
        elif parent >= 0:
            if tag in BLOCKS:
                element = len(self.tags)
                self.tags.append(tag)
                self.parents.append(parent)
                self.inner.append(0)
                self.links.append(0)
            self.inner[element] += 1
            self.links[element] += tag == "a"
        if tag not in VOID:
            self.open.append((tag, element, in_link or tag == "a", in_article or tag in ("article", "main")))
            self.count[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self._close({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else set())
            self.block += 1
        else:
            self._close_inline(tag)

    def _close_inline(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._cut(depth)
                return
            if self.open[depth][0] in BLOCKS:
                return


def read_page(source: str) -> Page:
    """Parse a page. An element set aside for a word in its class stays after all if it holds half the text or more."""
    page, spared = Page(source), frozenset()
    while page.doubtful:
        half = (sum(len(text.strip()) for _, _, text, _ in page.pieces) + sum(page.doubtful.values())) / 2
        large = {at for at, size in page.doubtful.items() if size and size >= half}
        if not large:
            break
        spared |= large
        page = Page(source, spared)
    return page


def densities(page: Page) -> tuple[list[float], list[int]]:
    """The composite text density of every element, and the last element of its subtree."""
    count = len(page.tags)
    chars, linked, last = [0] * count, [0] * count, list(range(count))
    inner, links = list(page.inner), list(page.links)
    for element, _, text, in_link in page.pieces:
        size = len(text.strip())
        chars[element] += size
        linked[element] += size * in_link
    for i in range(count - 1, 0, -1):
        parent = page.parents[i]
        last[parent] = max(last[parent], last[i])
        for values in (chars, inner, links, linked):
            values[parent] += values[i]
    share = linked[0] / max(1, chars[0])
    found = []
    for c, t, a, n in zip(chars, inner, linked, links):
        base = math.log(c / max(1, c - a) * a + share * c + math.e)
        found.append(c / t * math.log(c / max(1, a) * t / max(1, n)) / max(math.log(base), 0.1) if c else 0.0)
    return found, last


def link_lists(page: Page, top: int, end: int) -> set[int]:
    """The elements from ``top`` to ``end`` in those children of ``top`` that are several links and little else."""
    part, count = list(range(len(page.tags))), len(page.tags)
    chars, linked, links = [0] * count, [0] * count, [0] * count
    for i in range(top + 1, end + 1):
        if page.parents[i] != top:
            part[i] = part[page.parents[i]]
        links[part[i]] += page.links[i]
    for element, _, text, in_link in page.pieces:
        size = len(text.strip())
        chars[part[element]] += size
        linked[part[element]] += size * in_link
    return {i for i in range(top + 1, end + 1) if links[part[i]] > 1 and 2 * linked[part[i]] > chars[part[i]]}


def main_text(source: str | None) -> str:
    """The article of a page: blocks joined by line feeds, white space inside a block made one space."""
    page = read_page(source or "")
    density, last = densities(page)
    sums, parents = [0.0] * len(density), page.parents
    for i in range(len(density) - 1, 0, -1):
        sums[i] = sums[i] or density[i]  # an element without elements has its own density
        sums[parents[i]] += density[i]
    best = list(range(len(density)))  # the element with the largest sum in each subtree
    for i in range(len(density) - 1, 0, -1):
        best[parents[i]] = max(best[parents[i]], best[i], key=lambda j: (sums[j], -j))
    top = next((i for i, tag in enumerate(page.tags) if tag == "body"), 0)
    threshold, i = density[best[top]], best[top]
    while i > top:
        i = parents[i]
        threshold = min(threshold, density[i])
    marked = set()
    passed = [i == top for i in range(len(density))]
    for i in range(top, last[top] + 1):  # parents come before their children
        passed[i] = (i == top or passed[parents[i]]) and density[i] >= threshold
        if passed[i]:
            marked.add(best[i])
    whole = min(marked, default=top)
    while last[whole] < max(marked, default=top):  # up to the smallest subtree with all that is marked
        whole = parents[whole]
    kept = set(range(whole, last[whole] + 1))
    if whole == top:
        text_only = kept - link_lists(page, top, last[top])
        if any(element in text_only and text.strip() for element, _, text, _ in page.pieces):
            kept = text_only
    blocks: dict[int, list[str]] = {}
    for element, block, text, _ in page.pieces:
        if element in kept:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars. The text is empty where there is none, as for null html."""
    def run(batches):
        for batch in batches:
            texts = [main_text(source) for source in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [*map(len, texts)]})

    return map_batches(pages.select("page_id", "url", "html"), run, "page_id bigint, url string, text string, n_chars bigint", "page_id")
