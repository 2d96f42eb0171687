"""Main text of web pages by a linear-chain conditional random field.

A page is cut into its leaf blocks, the runs of text between block-level tags.
Each block is described by the tags and class words above it and by its text,
and the field labels the blocks in page order as main text or not. It is
trained on labelled page layouts, which are built here from parts that pages
have in common, and decoded with the Viterbi algorithm.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Tags inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never page text.
HIDDEN = frozenset("iframe noscript script style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an open one of the same kind ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Comments, declarations and the start of tags, up to the name.
MARKUP = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)", re.S)
#: The attributes of a tag up to its end. A quote opens a value only right after the equals sign.
ATTRIBUTES = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|))*+)>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
HIDDEN_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in HIDDEN}
#: Tags of page text; a drawing that is never closed ends before the first of them outside a foreignObject.
PAGE_TAGS = "article|aside|blockquote|body|center|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|span|table|ul"
HIDDEN_END["svg"] = re.compile(
    rf"(?:[^<]+|<foreignobject\b.*?</foreignobject\s*>|<(?!/svg\s*>|(?:{PAGE_TAGS})[\s/>]))*+(?:</svg\s*>)?", re.I | re.S)
#: Class names that say what else a layout has, such as with-sidebar, and nothing about the element.
LAYOUT_NAME = re.compile(r"(?:with|without|has|no)-", re.I)
BUCKETS = 2 ** 14


def leaf_blocks(source: str) -> list[tuple[str, tuple[str, ...], int]]:
    """(text, tags and class words above it, characters inside links) of each non-empty block, in page order."""
    found: list[tuple[str, tuple[str, ...], int]] = []
    above: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    place = linked = links = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, tuple(word for _, words in above for word in words), linked))
        parts.clear()
        linked = 0

    quotes = True
    while match := MARKUP.search(source, place):
        text = source[place:match.start()]
        parts.append(text)
        linked += len(text) * (links > 0)
        place, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        inside = quotes and ATTRIBUTES.match(source, place)
        if inside:
            place, attributes = inside.end(), inside[1]
        else:  # a quote is never closed: from here on, each tag ends at the next ">"
            quotes, start, place = False, place, source.find(">", place) + 1 or len(source)
            attributes = source[start:place].removesuffix(">")
        if tag == "svg" and attributes.endswith("/"):
            continue
        if tag in HIDDEN and not match[1]:
            closing = HIDDEN_END[tag].search(source, place)
            place = closing.end() if closing else len(source)
            continue
        if tag == "a":
            links = 0 if match[1] else 1
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            end_block()
            if match[1] or tag in SELF_ENDING:
                same = next((i for i in range(len(above) - 1, -1, -1) if above[i][0] == tag), None)
                if same is not None and (match[1] or same == len(above) - 1):
                    del above[same:]
            # Pages may leave out </head>; whatever in it is no page text is hidden by its own tag.
            if not match[1] and tag not in VOID and tag != "head":
                names = [name for found_names in NAMES.findall(attributes) for name in "".join(found_names).split()]
                words = [w for name in names if not LAYOUT_NAME.match(name) for w in re.findall("[a-z]+", name.lower())]
                above.append((tag, (tag, *("." + w for w in words))))
    parts.append(source[place:])
    end_block()
    return found


def features(blocks: list[tuple[str, tuple[str, ...], int]]) -> list[list[int]]:
    """Hashed features of each block; columns of the field's weight table."""
    from xxhash import xxh32_intdigest

    known: dict[str, int] = {}

    def column(name: str) -> int:
        if name not in known:
            known[name] = xxh32_intdigest(name) % BUCKETS
        return known[name]

    rows = []
    for text, above, linked in blocks:
        length = len(text)
        names = {"bias", f"length {min(length.bit_length(), 10)}", f"links {4 * min(linked, length) // length}",
                 f"ends {text[-1] in '.!?:;'}", f"parent {above[-1] if above else ''}", *("under " + word for word in above)}
        if "\N{COPYRIGHT SIGN}" in text:
            names.add("copyright")
        rows.append([column(name) for name in sorted(names)])
    return rows


class BlockField:
    """Weights of the features for the two labels, and of each step from label to label."""

    def __init__(self):
        self.block, self.step = np.zeros((BUCKETS, 2)), np.zeros((2, 2))

    def scores(self, rows: list[list[int]]) -> np.ndarray:
        return np.array([self.block[row].sum(axis=0) for row in rows])

    def decode(self, rows: list[list[int]]) -> list[int]:
        """The likeliest labels of a whole page (Viterbi)."""
        if not rows:
            return []
        (out, in_), back = self.scores(rows).tolist()[0], []
        (oo, oi), (io, ii) = self.step.tolist()
        for to_out, to_in in self.scores(rows).tolist()[1:]:
            back.append((int(in_ + io > out + oo), int(in_ + ii > out + oi)))
            out, in_ = max(out + oo, in_ + io) + to_out, max(out + oi, in_ + ii) + to_in
        labels = [int(in_ > out)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def learn(self, rows: list[list[int]], labels: list[int], rate: float) -> None:
        """One gradient step on the page's log-likelihood, by forward and backward sums."""
        scores, count = self.scores(rows), len(rows)
        ahead, behind = np.zeros((count, 2)), np.zeros((count, 2))
        ahead[0] = scores[0]
        for i in range(1, count):
            ahead[i] = scores[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.step, axis=0)
        for i in range(count - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(self.step + (scores[i + 1] + behind[i + 1])[None], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        expected = np.exp(ahead + behind - total)
        step = np.zeros((2, 2))
        for i in range(1, count):
            step[labels[i - 1], labels[i]] += 1
            step -= np.exp(ahead[i - 1][:, None] + self.step + (scores[i] + behind[i])[None] - total)
        for row, label, chance in zip(rows, labels, expected):
            self.block[row] += rate * (np.eye(2)[label] - chance)
        self.step += rate * step


#: Parts around the main text: an element and the class words it may have.
SURROUNDINGS = {
    "nav": ["", "menu", "main-nav", "breadcrumbs"], "header": ["", "site-header", "masthead"], "footer": ["", "site-footer"],
    "aside": ["", "sidebar", "related"], "form": ["", "search", "newsletter"],
    "div": ["ad", "ads", "advert", "banner", "sponsored", "promo", "cookie-notice", "notice", "consent", "popup", "menu", "navbar", "sidebar",
            "widget", "related", "recommended", "share", "social", "comments", "comment-list", "footer", "header", "newsletter", "subscribe", "login"],
    "section": ["comments", "related", "newsletter", "promo"], "ul": ["menu", "nav", "tags", "comments", "pagination"],
}
#: Elements that hold the main text, with their class words.
MAIN = [("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "article-body"), ("div", "post-content"),
        ("div", "entry"), ("section", "story"), ("div", "")]
#: Class words of elements around the main text and its surroundings alike.
LAYOUTS = ["page", "container", "wrapper", "layout two-columns", "row", "layout sidebar-right", "grid", "site", "inner"]


def labelled_page(random: np.random.Generator) -> tuple[str, list[int]]:
    """A made-up page and the label of each of its blocks (1: main text)."""
    labels: list[int] = []

    def words(low: int, high: int) -> str:
        return " ".join("".join(random.choice(list("aeioudnrst"), random.integers(2, 9))) for _ in range(random.integers(low, high)))

    def block(tag: str, text: str, main: int) -> str:
        labels.append(main)
        return f"<{tag}>{text}</{tag}>"

    def around() -> str:
        tag = str(random.choice(list(SURROUNDINGS)))
        name, long = str(random.choice(SURROUNDINGS[tag])), random.random() < 0.4
        if tag == "ul" or tag == "nav" or random.random() < 0.3:
            inside = "".join(block("li", f'<a href="/x">{words(1, 4)}</a>', 0) for _ in range(random.integers(2, 7)))
        elif random.random() < 0.5:
            inside = words(4, 40).capitalize() + str(random.choice([".", ""]))
            labels.append(0)
        else:
            inside = "".join(block("p", words(8, 50).capitalize() + "." if long else words(1, 9), 0) for _ in range(random.integers(1, 4)))
        return f'<{tag} class="{name}">{inside}</{tag}>' if name else f"<{tag}>{inside}</{tag}>"

    def generated() -> str:
        """A class name as style tools make them up."""
        return "-".join("".join(random.choice(list("abcdefghijkmnpqrstuvwxyz0123456789"), random.integers(2, 7))) for _ in range(2))

    def layout(inside: str) -> str:
        name = generated() if random.random() < 0.4 else str(random.choice(LAYOUTS))
        return f'<div class="{name}">{inside}</div>'

    tag, name = MAIN[random.integers(len(MAIN))]
    if random.random() < 0.3:
        name = f"{name} {generated()}"
    before = "".join(around() for _ in range(random.integers(1, 4)))
    page = f'<{tag} class="{name}">'
    if random.random() < 0.8:
        page += block("h1", words(2, 12).capitalize(), 1)
    for _ in range(random.integers(1, 12)):
        kind = random.random()
        if kind < 0.08:
            page += around()
        elif kind < 0.2:
            page += block(str(random.choice(["h2", "h3", "blockquote", "pre", "li", "td"])), words(1, 12).capitalize(), 1)
        else:
            page += block("p", words(1, 80).capitalize() + str(random.choice([".", ".", ".", ""])), 1)
    page += f"</{tag}>"
    if random.random() < 0.4:
        page = layout(page)
    page = before + page + "".join(around() for _ in range(random.integers(1, 4)))
    return layout(page) if random.random() < 0.5 else page, labels


def fit_field(pages: int = 1_000, rounds: int = 3, seed: int = 9) -> BlockField:
    """Train on ``pages`` labelled pages."""
    random, field = np.random.default_rng(seed), BlockField()
    examples = [(features(leaf_blocks(page)), labels) for page, labels in (labelled_page(random) for _ in range(pages))]
    for turn in range(rounds):
        for i in random.permutation(len(examples)):
            field.learn(*examples[i], rate=0.2 / (1 + turn))
    return field


def main_text(source: str | None, field: BlockField) -> str:
    blocks = leaf_blocks(source or "")
    return "\n".join(block[0] for block, label in zip(blocks, field.decode(features(blocks))) if label)


def _extracted(field: BlockField, source: str):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = pa.array([main_text(page.as_py(), field) for page in part.column(source)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], [*part.schema.names[:-1], "text"])
    return extract


def extract_text(pages: DataFrame, field: BlockField, html_column: str = "html") -> DataFrame:
    """Replace the column of page sources by ``text``, the page's main text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one line feed in page order. A null or
    empty page, and one without main text, has an empty text. Broken markup is
    read as far as it goes: open elements end with the page. Repeated rows
    give equal texts. All other columns stay, but for an earlier ``text``,
    which is replaced; an empty table gives an empty result.
    """
    source = max(pages.columns, key=len) + "_"  # a name that no column has
    others = [c for c in pages.columns if c not in (html_column, "text")]
    rows = pages.select(*(pages[c] for c in others), pages[html_column].alias(source))
    kept = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in others)
    return rows.mapInArrow(_extracted(field, source), f"{kept}text string")
