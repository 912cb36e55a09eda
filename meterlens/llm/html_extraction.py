"""Main text of web pages, by labelling every block of text in its context.

A page becomes the sequence of its text blocks. Each block is described by the
elements around it and by hashed words, and a bidirectional LSTM labels it as
article text or not, having read the whole page. There are no labelled pages, so
the network learns from composed ones: text from real pages is set into randomly
drawn layouts, whose parts are known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.block_labeller import SequenceLabeller
from meterlens.llm.text_arrays import LETTERS, hash_words, slices, split_words, text_bytes

TAG_BUCKETS, WORD_BUCKETS = 1024, 32
SAMPLE_PAGES, COMPOSED_PAGES = 300, 1000

UNSEEN = "script|style|noscript|template|textarea|title|svg|iframe|select|button"
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<svg\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>|<({UNSEEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*+>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PARTS = re.compile(r"[a-z]+")


def text_blocks(html: str | None) -> list[tuple[str, str, float]]:
    """Blocks of visible text in page order, each with its elements (outermost first) and its share of link text.

    Inline elements do not part a block. Tags may be left open or closed twice.
    """
    html = html or ""
    blocks: list[tuple[str, str, float]] = []
    open_: list[tuple[str, str]] = []
    pieces, linked, in_link, at = [], 0, False, 0

    def end_block() -> None:
        nonlocal pieces, linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append((text, " ".join(x for _, x in open_), min(1.0, linked / len(text))))
        pieces, linked = [], 0

    for token in TOKEN.finditer(html):
        piece = html[at:token.start()]
        if piece:
            pieces.append(piece)
            linked += len(piece) * in_link
        at = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            in_link = not token[2]
        elif name == "br":
            pieces.append(" ")
        elif name and name not in INLINE and name != "img":
            end_block()
            if token[2]:
                place = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name), None)
                if place is not None:
                    del open_[place:]
            elif name not in EMPTY:
                if open_ and open_[-1][0] in CLOSED_BY_NEXT and (open_[-1][0] == name or open_[-1][0] == "p"):
                    open_.pop()
                parts = NAME_PARTS.findall(" ".join("".join(m) for m in NAMES.findall(token[4])).lower()) if token[4] else []
                open_.append((name, " ".join([f"<{name}>", *parts])))
    pieces.append(html[at:])
    end_block()
    return blocks


def _path_vector(path: str) -> np.ndarray:
    """Which hashed element and class names surround a block; the innermost element counts once more by itself."""
    out = np.zeros(TAG_BUCKETS, np.float32)
    names = path.split()
    inner = next((x for x in reversed(names) if x[0] == "<"), "")
    out[[crc32(x.encode()) % TAG_BUCKETS for x in [*names, f"inner{inner}"]]] = 1
    return out


def _text_vectors(texts: list[str], links: list[float]) -> np.ndarray:
    """Hashed words, length, share of links, and how a block ends."""
    column = pa.array(texts, pa.string())
    words = split_words(*text_bytes(column), LETTERS)
    counts = np.diff(words.first)
    block = np.repeat(np.arange(len(texts)), counts)
    bucket = (hash_words(words)[0] % np.uint64(WORD_BUCKETS)).astype(np.int64)
    hashed = np.bincount(block * WORD_BUCKETS + bucket, minlength=len(texts) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    hashed = hashed / np.maximum(1, np.linalg.norm(hashed, axis=1, keepdims=True))
    own = np.stack([np.log1p(counts) / 4, np.array(links), np.array([t[-1:] in ".!?…" for t in texts], float)], axis=1)
    return np.hstack([hashed, own]).astype(np.float32)


ARTICLE = "article|main|div content|div post|div entry content|div article body|section story|div text|div main|section|div"
PARTS = {  # what surrounds an article: elements, then those of single blocks
    "menu": ("nav|div menu|div navbar|ul nav|div breadcrumb|div navigation|div", "li|li|div|p"),
    "header": ("header|div header|div masthead|div top bar|div", "div|p|h1|span"),
    "footer": ("footer|div footer|div copyright|div legal|div site info|div", "p|div|li"),
    "sidebar": ("aside|div sidebar|div widget|section related|div recommended|div trending|div", "li|p|h3|div"),
    "notice": ("div notice|div cookie banner|div consent|div alert|section newsletter|div subscribe|div popup modal", "p|div"),
    "advert": ("div ad|div ads|div advert|aside sponsored|div banner promo|div advertisement", "p|div"),
    "form": ("form|form search|form login|div signup form", "div|p|fieldset|legend|li"),
    "comments": ("section comments|div comments|div comment list|ol commentlist|div discussion replies|div user reviews", "p|div comment|li|li comment"),
    "share": ("div share|div social|ul tags|div byline meta|div author bio", "li|div|p"),
}
LINKED = {"menu": 0.9, "footer": 0.5, "sidebar": 0.7, "share": 0.7, "advert": 0.3, "header": 0.4}


def compose_page(texts: list[str], rng: np.random.Generator) -> list[tuple[str, str, float, int]]:
    """Blocks of one page in a drawn layout: text, elements, share of link text, and 1 for article text."""
    pick = lambda choices: (lambda x: " ".join([f"<{x[0]}>", *x[1:]]))(choices.split("|")[rng.integers(choices.count("|") + 1)].split())

    def words(low: int, high: int) -> str:
        found = texts[rng.integers(len(texts))].split()
        begin = rng.integers(max(1, len(found) - low))
        return " ".join(found[begin:begin + rng.integers(low, high + 1)])

    def part(kind: str, outer: str) -> list[tuple[str, str, float, int]]:
        around, inner = PARTS[kind]
        path, long = f"{outer} {pick(around)}", kind in ("comments", "notice", "advert") or rng.random() < 0.1
        link, bare = float(rng.random() < LINKED.get(kind, 0.05)), rng.random() < 0.35
        count = 1 if bare else rng.integers(1, 4 if kind in ("notice", "advert") else 9)
        return [(words(3, 60) if long or bare and rng.random() < 0.5 else words(1, 8), path if bare else f"{path} {pick(inner)}", link, 0) for _ in range(count)]

    body = "<html> <body>" + (f" {pick('div page|div wrapper|div container|div')}" if rng.random() < 0.5 else "")
    page = [b for kind in ("header", "menu", "notice", "advert", "sidebar") if rng.random() < 0.5 for b in part(kind, body)]
    inside = f"{body} {pick('main|div row|div')}" if rng.random() < 0.3 else body
    path = f"{inside} {pick(ARTICLE)}"
    if rng.random() < 0.8:
        page.append((words(2, 14), f"{path} {pick('h1|h1|h2|header title')}", 0.0, 1))
    for _ in range(rng.integers(1, 25)):
        text = words(1, 6) if rng.random() < 0.25 else texts[rng.integers(len(texts))]
        page.append((text, f"{path} {pick('p|p|p|p|p|p|h2|h3|blockquote|li|td|pre|div')}", float(rng.random() < 0.03), 1))
        if rng.random() < 0.06:
            page += part(str(rng.choice(["advert", "share", "form", "sidebar", "notice"])), path)
    if rng.random() < 0.4:
        page += part("comments", path if rng.random() < 0.3 else inside)
    return page + [b for kind in ("share", "sidebar", "form", "advert", "notice", "menu", "footer") if rng.random() < 0.4 for b in part(kind, body)]


class BlockModel:
    """Labels the text blocks of pages; fitted on pages composed of ``texts``."""

    def __init__(self, texts: list[str], pages: int = COMPOSED_PAGES, seed: int = 0):
        rng = np.random.default_rng(seed)
        composed = [compose_page(texts, rng) for _ in range(pages)]
        blocks = [b for page in composed for b in page]
        x = np.hstack([np.stack([_path_vector(b[1]) for b in blocks]), _text_vectors([b[0] for b in blocks], [b[2] for b in blocks])])
        self.network = SequenceLabeller(x.shape[1], seed)
        self.network.fit(x, np.array([b[3] for b in blocks], np.float32), np.cumsum([0, *map(len, composed)]))

    def main_text(self, pages: list[list[tuple[str, str, float]]]) -> list[str]:
        """Article blocks of each page, joined by a space."""
        blocks, first = [b for page in pages for b in page], np.cumsum([0, *map(len, pages)])
        if not blocks:
            return [""] * len(pages)
        paths: dict[str, int] = {}
        place = [paths.setdefault(b[1], len(paths)) for b in blocks]
        weights = self.network.weights["input"]
        projected = (np.stack([_path_vector(p) for p in paths]) @ weights[:TAG_BUCKETS])[place]
        projected += _text_vectors([b[0] for b in blocks], [b[2] for b in blocks]) @ weights[TAG_BUCKETS:]
        chosen = self.network.label(projected, first) >= 0.5
        return [" ".join(blocks[k][0] for k in range(a, b) if chosen[k]) for a, b in zip(first[:-1], first[1:])]


def fit_blocks(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> BlockModel:
    """Fit a model with text from about ``sample_pages`` pages, drawn by a hash of their ids. Labels and layouts of real pages are not used."""
    share = min(1.0, sample_pages / max(1, pages.count()))
    drawn = pages.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20)).filter(F.length(html_col) < 200_000)
    texts = sorted({text for row in drawn.select(html_col).collect() for text, _, _ in text_blocks(row[0]) if len(text.split()) >= 8})
    return BlockModel(texts or ["No page has any text."])


def extract_main_text(pages: DataFrame, model: BlockModel, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``text`` and ``n_chars`` (its code points) of every page's article.

    White space inside a block becomes one space, and blocks are joined by one. A
    null or empty page, and one without an article, has an empty text. Rows that
    repeat an id are read one by one; columns besides these two are passed on,
    except those named as the results.
    """
    names = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    source = pages.select(*names, F.col(html_col).alias("text"))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = shared.value.main_text([text_blocks(html) for html in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], batch.schema.names)

    return source.mapInArrow(extract, source.schema).withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all web pages."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, fit_blocks(pages))
