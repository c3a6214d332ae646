"""Extract the main text of web pages with a recurrent labeller of their blocks.

A page is read as the sequence of its text blocks. Each block is described by the tags
and class names it lies in, by hashes of its words and by a few shapes (length, share of
link text, place in the page). A bidirectional LSTM reads the whole sequence, so each
verdict knows what stands before and after the block, and marks the blocks of the main
text. Both the network and its training are numpy.

There are no labelled pages. The labeller learns from pages whose markup says what is
what (``article``, ``nav``, ``footer`` ...). Their blocks are shown again under other
names and between further menus, notices, forms and comments, so that the labeller also
knows pages which are marked up differently. Some copies have no telling names at all;
there it learns to go by words, shapes and neighbours.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import WordHasher, map_batches, pages

#: How many pages the labeller learns from at most, chosen by a hash of their id, and how
#: many characters they may have in all; pages of up to an equal share of these come first.
TRAINING_PAGES = 240
TRAINING_CHARS = 48_000_000
#: Training follows the context of a block over runs of so many blocks.
_RUN = 64

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skip>script|style|title|noscript|template|svg|math|iframe|object|textarea|select)\b.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?:/?[a-z]|[!?])[^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PARTS = re.compile(r"[^a-z]+")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass
class Block:
    """A run of text between block-level tags; ``path`` has the tags and names around it, outermost first."""

    path: tuple[tuple[str, ...], ...]
    text: str
    link_chars: int = 0


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    open_tags: list[tuple[str, ...]] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    in_link: bool = False

    def text(self, raw: str) -> None:
        if raw:
            self.parts.append(raw)
            if self.in_link:
                self.link_chars += len(raw)

    def flush(self) -> None:
        if self.parts and (text := " ".join(html.unescape("".join(self.parts)).split())):
            self.blocks.append(Block(tuple(self.open_tags), text, self.link_chars))
        self.parts, self.link_chars = [], 0

    def tag(self, name: str, ends: bool, attributes: str) -> None:
        if name in _INLINE:
            if name == "br":
                self.parts.append(" ")
            if name == "a":
                self.in_link = not ends
            return
        self.flush()
        self.in_link = False
        if ends:
            for depth in range(len(self.open_tags) - 1, -1, -1):
                if self.open_tags[depth][0] == name:
                    del self.open_tags[depth:]
                    break
        elif name not in _VOID:
            if self.open_tags and self.open_tags[-1][0] in _CLOSES.get(name, {"p"}):
                self.open_tags.pop()
            found = " ".join("".join(groups) for groups in _NAMES.findall(attributes)) if attributes else ""
            self.open_tags.append((name, *filter(None, _NAME_PARTS.split(found.lower()))))


def read_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order; scripts, styles, comments and the head's title are none."""
    reader, done = _Reader(), 0
    page = page or ""
    for match in _MARKUP.finditer(page):
        reader.text(page[done : match.start()])
        done = match.end()
        if match["tag"]:
            reader.tag(match["tag"].lower(), bool(match["end"]), match["attributes"])
    reader.text(page[done:])
    reader.flush()
    return reader.blocks


# --- what the labeller sees -------------------------------------------------------

_PATH_SIZE, _WORD_SIZE, _SHAPES = 64, 48, 7
INPUT_SIZE = _PATH_SIZE + _WORD_SIZE + _SHAPES


class BlockVectors:
    """Vectors of blocks; those of names and paths are remembered."""

    def __init__(self) -> None:
        self.words = WordHasher()
        self.names: dict[str, np.ndarray] = {}
        self.paths: dict[tuple, np.ndarray] = {}

    def name(self, name: str) -> np.ndarray:
        if name not in self.names:
            seed = xxhash.xxh64_intdigest(name) % (1 << 32)
            self.names[name] = np.random.default_rng(seed).choice([-0.5, 0.5], _PATH_SIZE)
        return self.names[name]

    def path(self, path: tuple[tuple[str, ...], ...]) -> np.ndarray:
        if path not in self.paths:
            if len(self.paths) > 50_000:
                self.paths.clear()
            names = {name for element in path for name in element} - {"html", "body"}
            self.paths[path] = sum(map(self.name, sorted(names)), np.zeros(_PATH_SIZE))
        return self.paths[path]

    def page(self, blocks: list[Block]) -> np.ndarray:
        out = np.zeros((len(blocks), INPUT_SIZE), np.float32)
        hashes, bounds = self.words([block.text for block in blocks])
        sizes = np.diff(bounds)
        places = np.repeat(np.arange(len(blocks)) * _WORD_SIZE, sizes) + (hashes % np.uint64(_WORD_SIZE)).astype(np.int64)
        counts = np.bincount(places, minlength=len(blocks) * _WORD_SIZE).reshape(len(blocks), _WORD_SIZE)
        out[:, _PATH_SIZE : _PATH_SIZE + _WORD_SIZE] = counts / np.maximum(1, sizes)[:, None]
        for k, block in enumerate(blocks):
            text = block.text
            out[k, :_PATH_SIZE] = self.path(block.path)
            out[k, -_SHAPES:] = (
                np.log1p(len(text)) / 6,
                min(1.0, len(text) / 120),
                min(1.0, block.link_chars / len(text)),
                text[-1] in ".!?",
                k / len(blocks),
                1 / (k + 1),
                1 / (len(blocks) - k),
            )
        return out


# --- the network ------------------------------------------------------------------

Parameters = dict[str, np.ndarray]
HIDDEN = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _reverse(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each page's blocks in reverse order, the padding still at the end."""
    steps = np.arange(x.shape[1])
    order = np.where(steps < lengths[:, None], lengths[:, None] - 1 - steps, steps)
    return np.take_along_axis(x, order[:, :, None], 1)


def _lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Outputs of one direction for pages by steps by inputs; ``keep`` gets what training needs."""
    n, steps, _ = x.shape
    inputs = x @ w + b
    h = c = np.zeros((n, HIDDEN), x.dtype)
    out = np.empty((n, steps, HIDDEN), x.dtype)
    for t in range(steps):
        z = inputs[:, t] + h @ u
        gates, g = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        if keep is not None:
            keep.append((h, before, i, f, o, g, squashed))
        h = o * squashed
        out[:, t] = h
    return out


def _lstm_slopes(x: np.ndarray, u: np.ndarray, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of one direction's parameters, given those of its outputs."""
    dz_all = np.empty((*x.shape[:2], 4 * HIDDEN), x.dtype)
    du = np.zeros_like(u)
    dh_next = dc_next = np.zeros((len(x), HIDDEN), x.dtype)
    for t in range(x.shape[1] - 1, -1, -1):
        h, before, i, f, o, g, squashed = kept[t]
        dh = slope[:, t] + dh_next
        dc = dh * o * (1 - squashed**2) + dc_next
        dz = np.concatenate(
            [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1
        )
        du += h.T @ dz
        dh_next, dc_next = dz @ u.T, dc * f
        dz_all[:, t] = dz
    return np.einsum("nti,ntj->ij", x, dz_all, optimize=True), du, dz_all.sum((0, 1))


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in sequences])
    x = np.zeros((len(sequences), lengths.max(), INPUT_SIZE), np.float32)
    for k, s in enumerate(sequences):
        x[k, : len(s)] = s
    return x, lengths


def block_scores(p: Parameters, sequences: list[np.ndarray]) -> list[np.ndarray]:
    """For each page, the probability of each of its blocks to be main text."""
    x, lengths = _padded(sequences)
    forward = _lstm(x, p["w1"], p["u1"], p["b1"])
    backward = _reverse(_lstm(_reverse(x, lengths), p["w2"], p["u2"], p["b2"]), lengths)
    scores = _sigmoid(np.concatenate([forward, backward], 2) @ p["v"] + p["c"])
    return [row[:n] for row, n in zip(scores, lengths, strict=True)]


def fit_labeller(sequences: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, batch: int = 32) -> Parameters:
    """Train the network by gradient descent (Adam) on pages with labelled blocks."""
    rng = np.random.default_rng(7)
    p: Parameters = {"v": rng.normal(0, 0.3, 2 * HIDDEN), "c": np.zeros(1)}
    for k in "12":
        p[f"w{k}"] = rng.normal(0, 0.15, (INPUT_SIZE, 4 * HIDDEN))
        p[f"u{k}"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
        p[f"b{k}"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
    p = {name: value.astype(np.float32) for name, value in p.items()}
    mean, square = ({name: np.zeros_like(value) for name, value in p.items()} for _ in range(2))
    by_length = sorted(range(len(sequences)), key=lambda k: len(sequences[k]))
    groups = [by_length[k : k + batch] for k in range(0, len(by_length), batch)]
    step = 0
    for _ in range(epochs):
        for g in rng.permutation(len(groups)):
            step += 1
            x, lengths = _padded([sequences[k] for k in groups[g]])
            truth = np.zeros(x.shape[:2], np.float32)
            for row, k in enumerate(groups[g]):
                truth[row, : len(labels[k])] = labels[k]
            turned = _reverse(x, lengths)
            kept1: list = []
            kept2: list = []
            outputs = np.concatenate(
                [_lstm(x, p["w1"], p["u1"], p["b1"], kept1), _reverse(_lstm(turned, p["w2"], p["u2"], p["b2"], kept2), lengths)], 2
            )
            real = np.arange(x.shape[1]) < lengths[:, None]
            error = (_sigmoid(outputs @ p["v"] + p["c"]) - truth) * real / real.sum()
            back = error[:, :, None] * p["v"]
            slopes = {"v": np.einsum("nt,nth->h", error, outputs), "c": error.sum().reshape(1)}
            slopes["w1"], slopes["u1"], slopes["b1"] = _lstm_slopes(x, p["u1"], kept1, back[:, :, :HIDDEN])
            slopes["w2"], slopes["u2"], slopes["b2"] = _lstm_slopes(turned, p["u2"], kept2, _reverse(back[:, :, HIDDEN:], lengths))
            for name, slope in slopes.items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                p[name] -= 0.01 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
    return p


# --- training pages ---------------------------------------------------------------

#: Elements and names that enclose main text, and those that enclose something else.
MAIN_NAMES = ("article", "main", "content", "post", "entry", "story", "body-text")
OTHER_NAMES = (
    "nav", "menu", "navigation", "breadcrumb", "header", "masthead", "footer", "copyright", "aside", "sidebar", "widget",
    "ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "cookie", "consent", "notice", "alert", "popup",
    "modal", "newsletter", "subscribe", "form", "search", "login", "comment", "comments", "reply", "discussion", "reviews",
    "related", "recommended", "share", "social", "tags", "pagination", "legal",
)


def markup_label(block: Block) -> bool:
    """What a page's own markup says: inside a main element and in nothing else that has a name of its own."""
    names = {name for element in block.path for name in element}
    return bool(names & set(MAIN_NAMES)) and not names & set(OTHER_NAMES)


def _renamed(block: Block, main: bool, kind: str, rng: np.random.Generator) -> Block:
    """The block as another site would mark it up."""
    inner = str(rng.choice(["p", "p", "p", "h1", "h2", "h3", "li", "td", "blockquote"]))
    if rng.random() < 0.3:  # headings and points are short, in the main text and elsewhere
        block = Block(block.path, " ".join(block.text.split()[: int(rng.integers(1, 7))]), 0)
    if main:
        shell = ((kind,),) if kind in ("article", "main") else (("div", kind),)
        return Block((("html",), ("body",), *shell, (inner,)), block.text, block.link_chars)
    shell = str(rng.choice(MAIN_NAMES))
    around = () if rng.random() < 0.5 else ((shell,),) if shell in ("article", "main") else (("div", shell),)
    own = (kind,) if kind in ("nav", "header", "footer", "aside", "form") else ("div" if rng.random() < 0.6 else "section", kind)
    tail = ((inner,),) if rng.random() < 0.7 else ()
    return Block((("html",), ("body",), *around, own, *tail), block.text, block.link_chars)


#: What stands around the main text of many sites, in the languages of the pages.
SITE_PHRASES = (
    "Home", "About us", "Contact", "News", "Products", "Log in", "Sign up", "Search", "Menu", "Share", "Read more",
    "Related articles", "Advertisement", "Leave a comment", "Subscribe to our newsletter", "Privacy policy", "Terms of use",
    "We use cookies to improve your visit.", "Accept all cookies", "Copyright 2024 Example Ltd.", "All rights reserved.",
    "© 2023 Example", "Startseite", "Über uns", "Kontakt", "Anmelden", "Impressum", "Datenschutz", "Wir verwenden Cookies.",
    "Alle Rechte vorbehalten.", "Accueil", "À propos", "Connexion", "Mentions légales", "Nous utilisons des cookies.",
    "Tous droits réservés.", "Inicio", "Sobre nosotros", "Contacto", "Aviso legal", "Usamos cookies.",
    "Todos los derechos reservados.",
)


def _unnamed(blocks: list[Block], marks: list[bool], rng: np.random.Generator) -> list[tuple[Block, bool]]:
    """The page as a site would mark it up whose names say nothing, if it has any."""
    named, deep, plain = rng.random() < 0.5, int(rng.integers(0, 3)), rng.random() < 0.5

    def shell() -> tuple[tuple[str, ...], ...]:
        name = "".join(rng.choice(list("abcdefghijklmnoprstuvwxyz"), int(rng.integers(2, 8)))) if named else ""
        return (("html",), ("body",), *((("div", name) if name else ("div",),) * deep))

    def phrases(most: int) -> list[tuple[Block, bool]]:
        path, linked = (*shell(), ("div" if plain else str(rng.choice(["li", "p", "div"])),)), rng.random() < 0.6
        chosen = rng.choice(SITE_PHRASES, int(rng.integers(0, most + 1)))
        if len(chosen) and rng.random() < 0.4:  # a menu in one line
            chosen = [" ".join(chosen)]
        return [(Block(path, str(text), len(text) if linked else 0), False) for text in chosen]

    main, other, left_out = shell(), shell(), rng.random() < 0.6
    out = phrases(6)
    for k, (block, is_main) in enumerate(zip(blocks, marks, strict=True)):
        if k and is_main != marks[k - 1]:
            other, left_out = shell(), rng.random() < 0.6
            out += phrases(3) if rng.random() < 0.5 else []
        if left_out and not is_main:  # so that the main text may begin and end anywhere
            continue
        inner = ("div",) if plain else block.path[-1][:1] if block.path else ("p",)
        out.append((Block((*(main if is_main else other), inner), block.text, block.link_chars), is_main))
    return out + phrases(4)


def training_pages(read: list[list[Block]], copies: int = 3, seed: int = 11) -> tuple[list[list[Block]], list[np.ndarray]]:
    """Pages with labelled blocks: as they are, marked up anew with other blocks between, and without telling names."""
    rng = np.random.default_rng(seed)
    pages_out, labels = [], []
    texts = [block for blocks in read for block in blocks]

    def add(page: list[tuple[Block, bool]]) -> None:
        pages_out.append([block for block, _ in page])
        labels.append(np.array([main for _, main in page], np.float32))

    for blocks in read:
        marks = [markup_label(block) for block in blocks]
        add(list(zip(blocks, marks, strict=True)))
        for _ in range(copies):
            main_kind = str(rng.choice(MAIN_NAMES))
            other_kind = str(rng.choice(OTHER_NAMES))
            mixed: list[tuple[Block, bool]] = []
            for block, main in zip(blocks, marks, strict=True):
                if rng.random() < 0.12:
                    kind = str(rng.choice(OTHER_NAMES))
                    for k in rng.integers(0, len(texts), rng.integers(1, 5)):
                        mixed.append((_renamed(texts[k], False, kind, rng), False))
                if rng.random() < 0.2:
                    other_kind = str(rng.choice(OTHER_NAMES))
                mixed.append((_renamed(block, main, main_kind if main else other_kind, rng), main))
            add(mixed)
        if any(marks):
            for _ in range(copies):
                add(_unnamed(blocks, marks, rng))
    return pages_out, labels


def _training_sample(pages_df: DataFrame) -> list[str]:
    """The whole pages to learn from, within ``TRAINING_PAGES`` and ``TRAINING_CHARS``, but at least one."""
    sizes = pages_df.select("page_id", F.char_length("html").alias("size")).filter("size > 0")
    first = F.greatest("size", F.lit(TRAINING_CHARS // TRAINING_PAGES))
    chosen, total = [], 0
    for row in sizes.orderBy(first, F.xxhash64("page_id"), "page_id", "size").limit(TRAINING_PAGES).collect():
        total += row["size"]
        if chosen and total > TRAINING_CHARS:
            break
        chosen.append((row["page_id"], row["size"]))
    if not chosen:
        return []
    wanted = pages_df.sparkSession.createDataFrame(chosen, "page_id long, size int").distinct()
    same = F.col("p.page_id").eqNullSafe(F.col("w.page_id")) & (F.char_length("p.html") == F.col("w.size"))
    sample = pages_df.select("page_id", "html").alias("p").join(F.broadcast(wanted.alias("w")), same, "left_semi")
    return [row["html"] for row in sample.orderBy("page_id", "html").limit(len(chosen)).collect()]


def train_labeller(pages_df: DataFrame) -> Parameters | None:
    """Fit the labeller on a sample of ``pages_df(page_id, html)``; nothing if no page has text."""
    read = [blocks for page in _training_sample(pages_df) if (blocks := read_blocks(page))]
    if not read:
        return None
    vectors = BlockVectors()
    runs, marks = [], []
    for blocks, labels in zip(*training_pages(read), strict=True):
        page = vectors.page(blocks)
        for start in range(0, len(page), _RUN):
            runs.append(page[start : start + _RUN])
            marks.append(labels[start : start + _RUN])
    return fit_labeller(runs, marks)


def extract_main_text(pages_df: DataFrame, labeller: Parameters | None) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages_df(page_id, url, html)``.

    The main blocks are joined by line feeds, in page order and uncut. A null or empty
    page, or one without main text, gives an empty text. Repeated rows give equal rows.
    """

    def extract(page_id: list, url: list, source: list) -> dict[str, list]:
        vectors = BlockVectors()
        read = [read_blocks(page) for page in source]
        texts = [""] * len(read)
        order = sorted((k for k in range(len(read)) if read[k]), key=lambda k: len(read[k]))
        for group in _groups(order, [len(blocks) for blocks in read]):
            scores = block_scores(labeller, [vectors.page(read[k]) for k in group]) if labeller else []
            for k, score in zip(group, scores, strict=False):
                texts[k] = "\n".join(block.text for block, main in zip(read[k], score > 0.5, strict=True) if main)
        return {"page_id": page_id, "url": url, "text": texts, "n_chars": [len(text) for text in texts]}

    return map_batches(pages_df.select("page_id", "url", "html"), extract, "page_id long, url string, text string, n_chars long", rows=1000)


def _groups(order: list[int], sizes: list[int], cells: int = 20_000) -> Iterator[list[int]]:
    """Pages of like length together, no more than ``cells`` blocks with padding unless one page alone has more."""
    group: list[int] = []
    for k in order:
        if group and (len(group) + 1) * sizes[k] > cells:
            yield group
            group = []
        group.append(k)
    if group:
        yield group


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    table = pages(spark, source_dir)
    return extract_main_text(table, train_labeller(table))
