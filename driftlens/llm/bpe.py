"""Byte-pair encoding and decoding as streaming transducers.

Encoding reads a word symbol by symbol and keeps, for every prefix, the last
token of that prefix's encoding.  That token is unique: it is the one that can
stand after the encoding of what precedes it, which two tokens can exactly
when no merge would have joined symbols across their border.  No token is
longer than the longest of the merge list, so only the prefixes within that
distance can still be continued.  Once they all share their earlier tokens,
those are stable, are emitted and forgotten: memory does not grow with the
word.

The vocabulary file is in the JSON format of the ``tokenizers`` library.  Its
path is a parameter; the file is read once by the caller and sent to the
executors.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import unicodedata
import weakref
from codecs import getincrementaldecoder
from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.llm.common import portions, text_or_empty
from driftlens.sources.tables import read_table

NEVER = 1 << 40

#: Words whose tokens a task remembers; it then starts afresh.
REMEMBERED_WORDS = 300_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(256)
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class _Remembered(dict):
    """Results of a function by argument; starts afresh when it holds ``most`` of them."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class MergeList:
    """What the merge list says about tokens that stand side by side."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        self.end = end
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b, i) for i, (a, b) in reversed([*enumerate(merges)])}
        #: Do two tokens stay separate when they meet?
        self.borders = _Remembered(lambda pair: not self._joined(*pair), 2 * REMEMBERED_WORDS)
        reached: dict[str, int] = {s: i for s, i in vocab.items() if s not in self.parts}
        for i, (a, b) in enumerate(merges):
            if self.parts[a + b][2] == i and a in reached and b in reached and not self._joined(a, b, i):
                reached[a + b] = vocab[a + b]
        #: Tokens by their symbols, inside a word and at its end.  Borders refer to these strings instead of copies.
        self.inner = {s: s for s in reached if not s.endswith(end)}
        self.final = {s.removesuffix(end): s for s in reached if s.endswith(end)}
        #: No token covers more symbols, so no later symbol changes a border further back than that.
        self.lookahead = max(map(len, [*self.inner, *self.final]))

    def _edges(self, token: str, side: int, dies: int) -> Iterator[tuple[str, int]]:
        """Symbols that stand at a token's border over time, with the merge that ends each."""
        while True:
            yield token, dies
            if token not in self.parts:
                return
            dies = self.parts[token][2]
            token = self.parts[token][side]

    def _joined(self, a: str, b: str, before: int = NEVER) -> bool:
        """Would a merge ranked under ``before`` join symbols across the border of ``a`` and ``b``?

        Merges of one rank apply from the left, so the border's merge loses a
        tie to one inside ``a`` and wins a tie against one inside ``b``.
        """
        right = [*self._edges(b, 0, before)]
        for x, x_dies in self._edges(a, 1, before):
            for y, y_dies in right:
                rank = self.rank.get((x, y), NEVER)
                if rank < x_dies and rank <= y_dies and rank < before:
                    return True
        return False

    def encode(self, symbols: str) -> Iterator[str]:
        """Tokens of one word, given by its byte symbols; the last token carries the end mark."""
        borders, inner, reach, size = self.borders, self.inner, self.lookahead, len(symbols)
        last: list[str | None] = [None]   # last[i]: last token of the prefix that ends i symbols after `done`
        done = 0                          # symbols whose tokens are emitted
        for at in range(1, size):
            for start in range(max(done, at - reach), at):
                piece = inner.get(symbols[start:at])
                if piece:
                    before = last[start - done]
                    if before is None or borders[before, piece]:
                        last.append(piece)
                        break
            if at % (8 * reach) == 0:
                stable = self._stable_border(last)
                yield from self._path(last, stable)
                done, last = done + stable, last[stable:]
        for start in range(max(done, size - reach), size):
            piece = self.final.get(symbols[start:])
            if piece:
                before = last[start - done]
                if before is None or borders[before, piece]:
                    last.append(piece)
                    break
        yield from self._path(last, size - done)

    def _width(self, token: str) -> int:
        return len(token.removesuffix(self.end))

    def _stable_border(self, last: list[str | None]) -> int:
        """The last border that every continuation of the word shares."""
        open_ends = {*range(max(0, len(last) - self.lookahead), len(last))}
        while len(open_ends) > 1:
            at = max(open_ends)
            open_ends.remove(at)
            open_ends.add(at - self._width(last[at]))
        return open_ends.pop()

    def _path(self, last: list[str | None], at: int) -> Iterator[str]:
        found = []
        while at > 0:
            found.append(last[at])
            at -= self._width(last[at])
        return reversed(found)


def token_strings(file_text: str) -> dict[int, str]:
    """The spelling of every token by its id, special tokens included."""
    spec = json.loads(file_text)
    return {i: s for s, i in spec["model"]["vocab"].items()} | {
        t["id"]: t["content"] for t in spec.get("added_tokens", [])}


class Tokenizer:
    """Encoder and decoder for a vocabulary file with word ends."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or spec.get("decoder"):
            raise ValueError("expected a BPE vocabulary with word ends and no decoder of its own")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        if {*byte_symbols()} - {*model["vocab"]}:
            raise ValueError("the vocabulary lacks tokens for some bytes")
        self.merges = MergeList(model["vocab"], merges, model["end_of_word_suffix"])
        self.vocab = model["vocab"]
        self.symbols = dict(enumerate(byte_symbols()))
        self.word_ids = _Remembered(self._word_ids, REMEMBERED_WORDS)
        self.piece_ids = _Remembered(self._piece_ids, REMEMBERED_WORDS)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_pattern = regex.compile("(" + "|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split).findall
        #: Is a run of letters one word?
        self.letters_join = self.words(ascii_lowercase) == [ascii_lowercase]

    def _word_ids(self, word: str) -> tuple[int, ...]:
        symbols = word.encode().decode("latin-1").translate(self.symbols)
        return tuple(map(self.vocab.__getitem__, self.merges.encode(symbols)))

    def _piece_ids(self, piece: str) -> tuple[int, ...]:
        if self._is_one_word(piece):
            return self._word_ids(piece) if piece.islower() else self.piece_ids[piece.lower()]
        # Lower case letter by letter: no special form for a sigma that ends a word.
        plain = unicodedata.normalize("NFC", piece).replace("\u03a3", "\u03c3").lower()
        return tuple(itertools.chain.from_iterable(
            (self.piece_ids if self._is_one_word(word) else self.word_ids)[word] for word in self.words(plain)))

    def _is_one_word(self, text: str) -> bool:
        """Is the text a run of plain letters?  As a piece it is then remembered, so it need not be as a word."""
        return self.letters_join and text.isascii() and text.isalpha()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the strings of special tokens count as those tokens."""
        parts = self.special_pattern.split(text) if self.special_pattern and "<" in text else [text]
        found: list[Iterable[int]] = []
        for part in parts:
            if part in self.special:
                found.append((self.special[part],))
            else:
                # No word spans a space or a line, so what lies between them is encoded once.
                found.extend(map(self.piece_ids.__getitem__, part.replace("\n", " ").split(" ")))
        return np.fromiter(itertools.chain.from_iterable(found), np.int32)


class TokenStringDecoder:
    """Writes tokens as the vocabulary spells them, separated by spaces.

    The only state is whether a token came before.
    """

    def __init__(self, tokens: dict[int, str]):
        self.tokens, self.started = tokens, False

    def feed(self, ids: Iterable[int]) -> str:
        """The text that these next tokens add."""
        words = " ".join(map(self.tokens.__getitem__, ids))
        lead = " " if self.started and words else ""
        self.started |= bool(words)
        return lead + words


#: Code points of byte symbols with the bytes they stand for.
SYMBOL_BYTES = {ord(s): b for b, s in enumerate(byte_symbols())}


class PlainTextDecoder:
    """Turns tokens back into readable text: bytes are joined to characters, word ends are spaces.

    The state is the start of a character whose last bytes have yet to come;
    bytes that form no character read as U+FFFD.
    """

    def __init__(self, tokens: dict[int, str], end: str = "</w>"):
        self.tokens, self.end = tokens, end
        self.characters = getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """The text that these next tokens complete."""
        # No token spells a line feed, so it can mark where each one ends.
        spelled = "".join(f"{token}\n" for token in map(self.tokens.__getitem__, ids))
        symbols = spelled.replace(self.end + "\n", " ").replace("\n", "")
        return self.characters.decode(symbols.translate(SYMBOL_BYTES).encode("latin-1"), final)


#: What a Python process made of each broadcast file.  Spark drops a broadcast from a process whose next task
#: does without it, and the tokenizer with all its remembered words goes with it.
_loaded: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


class _Source:
    """The text of a vocabulary file, which a Python process parses once while its tasks use it."""

    def __init__(self, shared: Broadcast):
        self.shared = shared

    def load(self, kind: Callable):
        """What ``kind`` makes of the file's text."""
        found = _loaded.setdefault(self.shared, {})
        if kind not in found:
            found[kind] = kind(self.shared.value)
        return found[kind]


@functools.lru_cache(maxsize=4)
def _broadcast(context: SparkContext, text: str) -> Broadcast:
    return context.broadcast(text)


def vocabulary(spark: SparkSession, path: str) -> _Source:
    """Read a vocabulary file and share it with the executors; equal files are shared once."""
    with open(path, encoding="utf-8") as file:
        return _Source(_broadcast(spark.sparkContext, file.read()))


def encode_documents(docs: DataFrame, path: str, ids: str = "token_ids", decoded: str | None = None,
                     readable: bool = False) -> DataFrame:
    """``docs`` with the token ids of every whole text in the column ``ids``.

    With ``decoded``, a column of that name holds the text that the ids stand
    for, as :func:`decode_ids` gives it, from the same pass.

    NULL and empty texts have no tokens.  All other columns stay; one that
    already has the name of a new one is replaced.  Rows do not affect each
    other, and no row leaves its task.
    """
    source = vocabulary(docs.sparkSession, path)
    texts = docs.withColumn(ids, text_or_empty(docs["text"]))
    result = texts.withColumn(ids, F.lit(None).cast("array<int>"))
    if decoded:
        texts = texts.withColumn(decoded, F.lit(None).cast("string"))
        result = result.withColumn(decoded, F.lit(None).cast("string"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = source.load(Tokenizer)
        for batch in portions(batches, ids, 4 << 20):
            at = batch.schema.get_field_index(ids)
            found = [tokenizer.encode(text.as_py()) for text in batch.column(at)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(ends, np.concatenate([*found, np.empty(0, np.int32)]))
            batch = batch.set_column(at, ids, tokens)
            if decoded:
                spelled = source.load(token_strings)
                batch = batch.set_column(batch.schema.get_field_index(decoded), decoded, pa.array(
                    [decode_text(spelled, one, readable) for one in found], pa.string()))
            yield batch

    return texts.mapInArrow(encode, result.schema)


def decode_text(tokens: dict[int, str], ids: np.ndarray, readable: bool) -> str:
    """The text of one document's token ids."""
    if readable:
        return PlainTextDecoder(tokens).feed(ids.tolist(), final=True)
    return TokenStringDecoder(tokens).feed(ids.tolist())


def decode_ids(encoded: DataFrame, path: str, ids: str = "token_ids", column: str = "decoded",
               readable: bool = False) -> DataFrame:
    """``encoded`` with the text of its token ids in ``column``.

    By default tokens appear as the vocabulary spells them, separated by
    spaces, as the ``tokenizers`` library decodes files that name no decoder;
    with ``readable`` the lower-cased words of the text come back.
    """
    source = vocabulary(encoded.sparkSession, path)

    @F.pandas_udf("string")
    def decode(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = source.load(token_strings)
        for batch in rows:
            yield batch.map(lambda one: decode_text(tokens, one, readable), na_action="ignore")

    return encoded.withColumn(column, decode(F.col(ids)))


def default_vocabulary(folder: str | None = None) -> str:
    """``word_bpe_49k.json`` in ``folder``, by default the folder in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Encode and decode every document in folder ``root``; return sizes and digests."""
    path = path or default_vocabulary()
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, path, decoded="text").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
