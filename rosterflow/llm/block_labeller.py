"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks.  Each becomes a vector: its hashed tag path,
its hashed words and a few proportions.  A bidirectional LSTM reads the whole
sequence, so every block is labelled in the light of all others.

Pages carry no labels.  Training takes a bounded sample of pages whose elements
name their role (``article``, ``nav``, ``footer`` and so on), labels blocks by
those names, and lays them out anew among menus, notices, forms, sidebars and
comments under many kinds of names, at times under none.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.html_blocks import TextBlock, text_blocks_of
from rosterflow.llm.samples import read_table
from rosterflow.llm.text_arrays import text_blocks, words
from rosterflow.llm.workers import map_batches

TRAINING_PAGES = 600
PATH_BUCKETS = 96
WORD_BUCKETS = 48
FEATURES = PATH_BUCKETS + WORD_BUCKETS + 5
HIDDEN = 24
_CELLS = 20_000

#: Element names, classes and ids that mark page furniture.
FURNITURE = frozenset("ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments consent cookie "
                      "cookies footer form header login menu nav navigation newsletter notice pagination popup promo "
                      "related reply search share sidebar social sponsored subscribe toolbar widget".split())
#: Those that mark the article.
ARTICLE = frozenset("article content entry main post story".split())

#: Paths under which training pages show articles.
ARTICLE_PATHS = [("article",), ("main",), ("main", "article"), ("div", "content"), ("div", "main"), ("section", "post"),
                 ("div", "entry", "content"), ("div", "story"), ("div",), ()]
#: Paths of furniture before an article, inside it, and after it.
BEFORE = [("nav", "ul", "li"), ("header",), ("div", "header"), ("div", "menu"), ("div", "ad"), ("div", "cookie", "notice"),
          ("div", "banner"), ("form", "search"), ("aside",), ("div", "breadcrumb"), ("div", "notice"), ("form",)]
INSIDE = [("div", "ad"), ("aside",), ("div", "share"), ("figure", "sponsored"), ("form", "newsletter"), ("div", "related")]
AFTER = [("footer",), ("div", "footer"), ("aside", "sidebar"), ("div", "sidebar"), ("section", "comments", "div", "comment"),
         ("div", "comments"), ("ul", "comments", "li"), ("form", "comment", "reply"), ("div", "related"), ("div", "ad"),
         ("div", "newsletter"), ("div", "advertisement"), ("form",), ("div", "login")]


def block_vectors(blocks: list[TextBlock]) -> np.ndarray:
    """Feature vector of every block."""
    x = np.zeros((len(blocks), FEATURES), np.float32)
    rows, buckets = [], []
    for i, block in enumerate(blocks):
        for name in set(block.path):
            rows.append(i)
            buckets.append(crc32(name.encode("utf-8", "replace")) % PATH_BUCKETS)
    x[rows, buckets] = 1
    for part in text_blocks(pa.array([b.text for b in blocks], pa.large_string())):
        found = words(part)
        row = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
        counts = np.bincount(row * WORD_BUCKETS + (found.key % np.uint64(WORD_BUCKETS)).astype(np.int64),
                             minlength=(len(found.bounds) - 1) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
        own = slice(part.first, part.first + len(counts))
        x[own, PATH_BUCKETS:-5] = counts / np.maximum(np.sqrt((counts ** 2).sum(axis=1, keepdims=True)), 1)
        x[own, -1] = np.log1p(counts.sum(axis=1)) / 5
    x[:, -2] = [b.linked for b in blocks]
    x[:, -3] = [b.text[-1] in ".!?:;…\"" for b in blocks]
    x[:, -4] = np.linspace(0, 1, len(blocks))
    x[:, -5] = 1
    return x


def block_roles(blocks: list[TextBlock]) -> np.ndarray | None:
    """1 for blocks of the article and 0 for furniture, by the names around them.

    None if some block lies in neither or the page has no article.
    """
    roles = []
    for block in blocks:
        inner = block.path.index("article") if "article" in block.path else len(block.path)
        furniture = any(name in FURNITURE and (name != "header" or i < inner) for i, name in enumerate(block.path))
        if not furniture and not ARTICLE.intersection(block.path):
            return None
        roles.append(0 if furniture else 1)
    return np.array(roles, np.float32) if any(roles) else None


def new_layout(blocks: list[TextBlock], roles: np.ndarray, draw: np.random.RandomState
               ) -> tuple[list[TextBlock], np.ndarray]:
    """The page's article among furniture of other kinds, which borrows texts from the page."""
    pick = lambda options: options[draw.randint(len(options))]
    texts = [b.text for b in blocks]
    base, out, labels = pick(ARTICLE_PATHS), [], []

    def furnish(paths: list[tuple[str, ...]], most: int, around: tuple[str, ...] = ()) -> None:
        for _ in range(draw.randint(most + 1)):
            path = pick(paths)
            is_menu = bool({"nav", "menu", "breadcrumb", "share"} & set(path))
            for _ in range(draw.randint(1, 6)):
                piece = pick(texts).split()
                start = draw.randint(len(piece))
                text = " ".join(piece[start:start + (draw.randint(1, 4) if is_menu else draw.randint(2, 40))])
                leaf = () if draw.randint(2) else ("p",)
                out.append(TextBlock(text, ("html", "body", *around, *path, *leaf), float(is_menu)))
                labels.append(0)

    furnish(BEFORE, 4)
    for block in (b for b, role in zip(blocks, roles, strict=True) if role):
        out.append(TextBlock(block.text, ("html", "body", *base, block.path[-1]), 0.0))
        labels.append(1)
        if draw.randint(12) == 0:
            furnish(INSIDE, 1, base)
    furnish(AFTER, 4, base if draw.randint(3) == 0 else ())
    return out, np.array(labels, np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with a logistic output per block."""

    def __init__(self, seed: int = 4):
        draw = np.random.RandomState(seed)
        normal = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.p |= {f"x{way}": normal(FEATURES, 4 * HIDDEN), f"h{way}": normal(HIDDEN, 4 * HIDDEN),
                       f"b{way}": np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)}

    def _read(self, x: np.ndarray, way: str) -> dict[str, np.ndarray]:
        """States after every step of (step, page, feature) input; gates are input, forget, output, candidate."""
        steps, pages, _ = x.shape
        given = x @ self.p[f"x{way}"] + self.p[f"b{way}"]
        gates = np.empty_like(given)
        cell, state = (np.zeros((steps + 1, pages, HIDDEN), np.float32) for _ in range(2))
        for t in range(steps):
            raw = given[t] + state[t] @ self.p[f"h{way}"]
            gates[t, :, :3 * HIDDEN] = _sigmoid(raw[:, :3 * HIDDEN])
            gates[t, :, 3 * HIDDEN:] = np.tanh(raw[:, 3 * HIDDEN:])
            i, f, o, g = np.split(gates[t], 4, axis=1)
            cell[t + 1] = f * cell[t] + i * g
            state[t + 1] = o * np.tanh(cell[t + 1])
        return {"gates": gates, "cell": cell, "state": state}

    def _back(self, x: np.ndarray, run: dict[str, np.ndarray], slope: np.ndarray, way: str) -> dict[str, np.ndarray]:
        """Gradients of one direction from the slopes of its states."""
        raw = np.empty_like(run["gates"])
        to_state = to_cell = np.zeros_like(slope[0])
        for t in reversed(range(len(x))):
            i, f, o, g = np.split(run["gates"][t], 4, axis=1)
            bent = np.tanh(run["cell"][t + 1])
            ds = slope[t] + to_state
            dc = to_cell + ds * o * (1 - bent ** 2)
            raw[t] = np.concatenate([dc * g * i * (1 - i), dc * run["cell"][t] * f * (1 - f),
                                     ds * bent * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            to_cell, to_state = dc * f, raw[t] @ self.p[f"h{way}"].T
        flat = raw.reshape(-1, 4 * HIDDEN)
        return {f"x{way}": x.reshape(-1, FEATURES).T @ flat,
                f"h{way}": run["state"][:-1].reshape(-1, HIDDEN).T @ flat, f"b{way}": flat.sum(axis=0)}

    def _run(self, pages: list[np.ndarray]) -> tuple:
        """Both readings of pages of any lengths; the backward one starts at each page's own end."""
        sizes = np.array([len(p) for p in pages])
        step = np.arange(sizes.max())[:, None]
        held, turned = step < sizes, np.where(step < sizes, sizes - 1 - step, step)
        x = np.zeros((sizes.max(), len(pages), FEATURES), np.float32)
        for i, page in enumerate(pages):
            x[:len(page), i] = page
        column = np.arange(len(pages))
        y = x[turned, column]
        ahead, back = self._read(x, "f"), self._read(y, "b")
        both = np.concatenate([ahead["state"][1:], back["state"][1:][turned, column]], axis=2)
        return x, y, held, turned, ahead, back, both, _sigmoid(both @ self.p["out"] + self.p["bias"])

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of every block to belong to the article, page by page."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            many = max(_CELLS // len(pages[order[-1]]), 1)
            chosen, order = order[-many:], order[:-many]
            scores = self._run([pages[i] for i in chosen])[-1]
            for column, i in enumerate(chosen):
                out[i] = scores[:len(pages[i]), column]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 6, batch: int = 24,
            rate: float = 0.01, seed: int = 9) -> BlockLabeller:
        """Adam on the mean log loss of the blocks."""
        draw, step = np.random.RandomState(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            for chosen in np.array_split(draw.permutation(len(pages)), max(len(pages) // batch, 1)):
                x, y, held, turned, ahead, back, both, score = self._run([pages[i] for i in chosen])
                gold = np.zeros_like(score)
                for column, i in enumerate(chosen):
                    gold[:len(labels[i]), column] = labels[i]
                error = np.where(held, score - gold, 0) / held.sum()
                slope = (error[..., None] * self.p["out"]).astype(np.float32)
                column = np.arange(len(chosen))
                gradients = {"out": np.tensordot(both, error, ((0, 1), (0, 1))), "bias": error.sum(keepdims=True)[0],
                             **self._back(x, ahead, slope[..., :HIDDEN], "f"),
                             **self._back(y, back, slope[..., HIDDEN:][turned, column], "b")}
                step += 1
                for k, g in gradients.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)
                    self.p[k] = (self.p[k] - rate * (1 - epoch / epochs) * move).astype(np.float32)
        return self


def train_block_labeller(sample: DataFrame, layouts: int = 3, seed: int = 7) -> BlockLabeller:
    """Fit on the ``html`` of pages, whose number the caller bounds.

    Pages that do not name their article are left out; without any, the
    labeller keeps its starting weights.
    """
    draw, pages, labels = np.random.RandomState(seed), [], []
    for (html,) in sample.select("html").where("html IS NOT NULL").toLocalIterator():
        blocks = text_blocks_of(html)
        roles = block_roles(blocks)
        if roles is None:
            continue
        for shown, own in [(blocks, roles), *(new_layout(blocks, roles, draw) for _ in range(layouts))]:
            pages.append(block_vectors(shown))
            labels.append(own)
    return BlockLabeller().fit(pages, labels) if pages else BlockLabeller()


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages``.

    ``text`` joins the blocks labelled as article by single spaces, in page
    order; it is empty for null, empty and textless pages.  Other columns are
    ignored; repeated rows are extracted each.
    """
    id_type = pages.schema["page_id"].dataType
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                blocks = [text_blocks_of(html) if html else [] for html in batch.column("html").to_pylist()]
                vectors = block_vectors([b for page in blocks for b in page])
                ends = np.cumsum([len(page) for page in blocks])
                scores = shared.value.probabilities(np.split(vectors, ends[:-1]))
                texts = [" ".join(b.text for b, p in zip(page, own, strict=True) if p >= 0.5)
                         for page, own in zip(blocks, scores, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"),
                                                  pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return map_batches(pages.select("page_id", "url", "html"), extract,
                       f"page_id {id_type.simpleString()}, url string, text string")


def page_main_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, location, "pages")
    sample = pages.orderBy(F.xxhash64("page_id"), "page_id").select("html").limit(TRAINING_PAGES)
    return (extract_main_text(pages, train_block_labeller(sample))
            .withColumn("n_chars", F.length("text").cast("long")))
