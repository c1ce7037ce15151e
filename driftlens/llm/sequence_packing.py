"""Pack tokenised documents into training sequences of a fixed length.

Every document ends with an end token.  Longer documents are cut so that all their pieces but
the first fill a sequence alone.  The other pieces are dealt into random groups.
Each group fills its sequences best-fit and then improves them by a local search:
pieces move, or change places one for one or two for one, whenever that makes the
fuller of two sequences fuller, so that the emptier one may run empty.  What lies
in sequences with room left meets the leftovers of other groups in a next round.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftlens.llm.bpe import vocabulary
from driftlens.llm.common import portions, saved, text_or_empty
from driftlens.sources.tables import read_table

#: How byte-level vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LENGTH = 1024
END = 2

#: Pieces that one task packs at a time.
GROUP = 20_000


def byte_encoder(text: str) -> Callable[[str], np.ndarray]:
    """An encoder for the text of a byte-level vocabulary file of the ``tokenizers`` library.

    ``tiktoken`` gives the same ids several times faster; it refuses texts with
    very long runs of white space, which the library itself then encodes.
    """
    spec = json.loads(text)
    # Bytes without a visible character of their own are spelled by those from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    spelled = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(spelled[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    exact, allowed = Tokenizer.from_str(text), {*special}

    def encode(text: str) -> np.ndarray:
        try:
            return np.array(fast.encode(text, allowed_special=allowed, disallowed_special=()), np.uint32)
        except ValueError:
            return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def cut_documents(docs: DataFrame, path: str, length: int = LENGTH, end: int = END, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``, and ``ids`` if wanted.

    Only documents of more than ``length`` tokens are cut, and only their
    first piece may be shorter than that.  NULL texts are empty; an empty text is its end
    token alone.  Repeated rows are packed as often as they occur.
    """
    source = vocabulary(docs.sparkSession, path)
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * with_ids)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = source.load(byte_encoder)
        for batch in portions(batches, "text", 4 << 20):
            columns = [[] for _ in schema]
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py()), np.uint32(end)).astype("<u4")
                first = len(ids) % length or length
                for piece, start in enumerate([0, *range(first, len(ids), length)]):
                    part = ids[start:start + length if piece else first]
                    for column, value in zip(columns, (doc, piece, start, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def filled_best(lengths: np.ndarray, room: int) -> np.ndarray:
    """A sequence number for each piece: the better of two best-fit fillings, longest pieces first.

    Looking for pairs saves more when there are many pieces to choose from.
    """
    return min((_filled(lengths, room, pairs) for pairs in (True, False)), key=np.max)


def _filled(lengths: np.ndarray, room: int, pairs_first: bool) -> np.ndarray:
    """Each sequence takes the longest piece left, then one that fills it to the end, or with ``pairs_first``
    two that do, or else the longest that fits.
    """
    queue = np.argsort(-lengths, kind="stable")
    left = np.bincount(lengths, minlength=room + 1)
    next_of = np.searchsorted(-lengths[queue], -np.arange(room + 1))   # first piece of each length in the queue
    at, count, longest = np.empty(len(lengths), np.int64), 0, room

    def take(size: int) -> int:
        at[queue[next_of[size]]] = count
        next_of[size] += 1
        left[size] -= 1
        return size

    remaining = len(lengths)
    while remaining:
        while not left[longest]:
            longest -= 1
        free = room - take(longest)
        remaining -= 1
        while free:
            sizes = np.flatnonzero(left[:free + 1])
            if not len(sizes):
                break
            pairs = sizes[pairs_first & (left[free - sizes] > 0) & ((2 * sizes != free) | (left[sizes] > 1))]
            chosen = [free] if left[free] else [pairs[-1], free - pairs[-1]] if len(pairs) else [sizes[-1]]
            free -= sum(take(size) for size in chosen)
            remaining -= len(chosen)
        count += 1
    return at


def exchanged(lengths: np.ndarray, at: np.ndarray, room: int) -> np.ndarray:
    """Empty sequences by moves and exchanges, each of which raises the sum of squared fills.

    From the emptiest sequence on, each gives pieces to fuller ones that have room for
    them, or for the difference to what it takes in return: one piece for none, one or
    two, or two for one.  Passes over all sequences go on while one empties any.
    """
    at = at.copy()
    free = room - np.bincount(at, lengths).astype(np.int64)
    items = np.flatnonzero(free[at] > 0)
    sizes, own = lengths[items], at[items]
    emptied = len(items) > 0
    while emptied:
        emptied = False
        # Pairs of pieces that lie, or lay when the pass began, in one sequence.
        order = np.lexsort((sizes, own))
        pairs = np.hstack([[order[:-k], order[k:]] for k in (1, 2, 3)])
        pairs = pairs[:, own[pairs[0]] == own[pairs[1]]]
        useless = set()
        for giver in np.argsort(-free, kind="stable"):
            # What fuller sequences have room for; those emptied have none.
            while 0 < free[giver] < room:
                change = _improvement(sizes, own, np.where(free < free[giver], free, 0), giver, pairs, useless)
                if change is None:
                    break
                given, taken, other = change
                gain = sizes[given].sum() - sizes[taken].sum()
                own[given], own[taken] = other, giver
                free[other] -= gain
                free[giver] += gain
            emptied |= free[giver] == room
            free[giver] %= room
    at[items] = own
    return at


def _improvement(sizes: np.ndarray, own: np.ndarray, free: np.ndarray, giver: int, pairs: np.ndarray,
                 useless: set) -> tuple[np.ndarray, np.ndarray, int] | None:
    """Pieces to give, pieces to take for them, and the other sequence, the longest pieces first.

    Of several changes, the one that leaves the other sequence least room wins.
    ``useless`` remembers sizes that found no partner in this pass.
    """
    mine = np.flatnonzero(own == giver)
    mine = mine[np.argsort(-sizes[mine], kind="stable")]
    paired = own[pairs[0]]
    both, paired_free = sizes[pairs].sum(0), np.where(paired == own[pairs[1]], free[paired], 0)
    for given in [*mine[:, None], *np.stack([mine[:-1], mine[1:]], 1)]:
        size = sizes[given].sum()
        key = size, len(given)
        if key in useless:
            continue
        fits = np.flatnonzero(free >= size)
        if len(fits):
            return given, given[:0], fits[free[fits].argmin()]
        for partners, lengths, room in ((np.arange(len(own))[None], sizes, free[own]), (pairs, both, paired_free))[:3 - len(given)]:
            gain = size - lengths
            good = np.flatnonzero((gain > 0) & (gain <= room))
            if len(good):
                taken = partners[:, good[(room[good] - gain[good]).argmin()]]
                return given, taken, own[taken[0]]
        useless.add(key)
    return None


def _round(pieces: DataFrame, groups: int, number: int, room: int) -> DataFrame:
    """Pack ``row, length`` in ``groups`` random groups: ``row, length, sequence, offset, open``."""
    schema = pa.schema([("row", pa.int64()), ("length", pa.int64()), ("sequence", pa.string()), ("offset", pa.int64()), ("open", pa.bool_())])

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        lengths = group["length"].to_numpy()
        at = exchanged(lengths, filled_best(lengths, room), room)
        order = np.argsort(at, kind="stable")
        ends = np.cumsum(lengths[order])
        starts = np.flatnonzero(np.r_[True, np.diff(at[order]) > 0])
        before = np.repeat(np.r_[0, ends[starts[1:] - 1]], np.diff(np.r_[starts, len(at)]))
        fill = np.bincount(at, lengths)
        names = [f"{number}-{group['part'][0]}-{s}" for s in at[order].tolist()]
        return pa.table([group["row"].take(order), lengths[order], names, ends - lengths[order] - before, fill[at[order]] < room], schema=schema)

    part = F.pmod(F.xxhash64("row", F.lit(number)), F.lit(groups)).alias("part")
    return pieces.select("row", "length", part).groupBy("part").applyInArrow(
        pack, "row long, length long, sequence string, offset long, open boolean")


def pack_pieces(pieces: DataFrame, room: int = LENGTH, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``room`` tokens as found.

    ``pieces`` has a ``length`` from 1 to ``room``; other columns stay.  Groups hold some ``group``
    pieces at random, so equal lengths spread evenly.  Rounds end when one group held all
    leftovers, or when more than half of the pieces were left over: then the lengths
    themselves leave gaps, which more company does not close.
    """
    pieces = saved(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    open_pieces, done = pieces.where(F.col("length") < room).select("row", "length"), []
    count, number = open_pieces.count(), 0
    while count:
        groups = -(-count // group)
        packed = saved(_round(open_pieces, groups, number, room), "packed-pieces")
        open_pieces, before = packed.where("open"), count
        count = open_pieces.count() if groups > 1 else 0
        if count > before // 2:
            count = 0
        done.append(packed.where("not open") if count else packed)
        number += 1
    full = pieces.where(F.col("length") == room).withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")})
    result = full.drop("row")
    if done:
        placed = done[0]
        for more in done[1:]:
            placed = placed.unionByName(more)
        # The first piece of a sequence names it.
        heads = placed.where("offset = 0").select("sequence", F.col("row").alias("sequence_id"))
        placed = placed.select("row", "sequence", "offset").join(heads, "sequence").drop("sequence")
        result = result.unionByName(pieces.join(placed, "row").drop("row"))
    return result


def token_sequences(docs: DataFrame, path: str, length: int = LENGTH) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, token_ids``, each at most ``length`` tokens."""
    packed = pack_pieces(cut_documents(docs, path, length, with_ids=True), length)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("token_ids"))


def default_byte_vocabulary(folder: str | None = None) -> str:
    """``byte_bpe_50k.json`` in ``folder``, by default the folder in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Where each piece of every document in folder ``root`` lies."""
    docs = read_table(spark, root, "documents")
    return pack_pieces(cut_documents(docs, path or default_byte_vocabulary()))
