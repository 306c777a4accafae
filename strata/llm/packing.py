"""Pack tokenized documents into training sequences of several lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.rows import send_fewer_rows
from strata.llm.tokens import Encoder, read_tokenizer

LENGTHS = (1024, 512, 256, 128)
# Tokens that a task gathers before it packs them, and tokens in one training step's group of sequences.
GATHERED_TOKENS = 4_000_000
STEP_TOKENS = 32_768

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_length int, step_id long")


class Pool:
    """Document pieces waiting for a place, by length; the longest that fits a gap is found at once."""

    def __init__(self):
        self.stacks: dict[int, list[tuple[int, int]]] = {}
        self.lengths = 0
        self.tokens = 0

    def add(self, doc: int, start: int, length: int) -> None:
        self.stacks.setdefault(length, []).append((doc, start))
        self.lengths |= 1 << length
        self.tokens += length

    def longest(self, most: int) -> int:
        """The greatest waiting length up to ``most``, or 0."""
        return max(0, (self.lengths & ((2 << most) - 1)).bit_length() - 1)

    def take(self, length: int) -> tuple[int, int, int]:
        stack = self.stacks[length]
        doc, start = stack.pop()
        if not stack:
            self.lengths ^= 1 << length
        self.tokens -= length
        return doc, start, length


def fill(pool: Pool, size: int) -> list[tuple[int, int, int]]:
    """Pieces that fill one sequence of ``size`` tokens exactly; ``pool`` must hold as many.

    The longest waiting piece comes first and the gaps go to the longest that fit.  When none does, the
    shortest waiting piece is cut and its rest waits on.
    """
    pieces, gap = [], size
    while gap:
        length = pool.longest(gap)
        if length:
            pieces.append(pool.take(length))
        else:
            shortest = (pool.lengths & -pool.lengths).bit_length() - 1
            doc, start, length = pool.take(shortest)
            pieces.append((doc, start, gap))
            pool.add(doc, start + gap, length - gap)
        gap -= pieces[-1][2]
    return pieces


def pack(pool: Pool, lengths: tuple[int, ...], last: bool) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """(length, pieces) of full sequences, longest tier first.

    A piece belongs to the shortest tier that holds it.  Each tier opens sequences while it has pieces of
    its own, and fills them up from the shorter tiers.  What cannot fill a sequence waits for more
    documents; at the ``last`` call it goes to sequences of falling powers of two, without padding.
    """
    out = []
    for size, shorter in zip(lengths, (*lengths[1:], 0)):
        while pool.longest(size) > shorter and pool.tokens >= size:
            out.append((size, fill(pool, size)))
    while last and pool.tokens:
        size = min(lengths[0], 1 << (pool.tokens.bit_length() - 1))
        out.append((size, fill(pool, size)))
    return out


def steps(packed: list[tuple[int, list]], step_tokens: int) -> list[int]:
    """A step number for each sequence: steps hold sequences of one length and alike attention costs.

    Sequences are dealt to their steps back and forth in order of the sum of squared piece lengths.
    """
    out, first = [0] * len(packed), 0
    for size in sorted({s for s, _ in packed}):
        own = [k for k, (s, _) in enumerate(packed) if s == size]
        own.sort(key=lambda k: -sum(length * length for _, _, length in packed[k][1]))
        n = -(-len(own) * size // step_tokens)
        for turn, k in enumerate(own):
            lap, place = divmod(turn, n)
            out[k] = first + (n - 1 - place if lap % 2 else place)
        first += n
    return out


def _pack_task(definition: str, end_id: int, lengths: tuple[int, ...], step_tokens: int):
    """For mapInArrow: (id, text) to the pieces of packed sequences; ids are unique across tasks."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool = Encoder(definition), Pool()
        docs: dict[int, tuple[int | None, bytes]] = {}
        sequence = step = TaskContext.get().partitionId() << 33
        number = gathered = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, step, docs
            done = whole + pack(pool, lengths, last)
            groups = steps(done, step_tokens)
            rows = []
            for (size, pieces), group in zip(done, groups):
                offset = 0
                for doc, start, length in pieces:
                    doc_id, ids = docs[doc]
                    rows.append((doc_id, start, length, ids[4 * start: 4 * (start + length)], len(ids) // 4,
                                 sequence, offset, size, step + group))
                    offset += length
                sequence += 1
            step += max(groups, default=-1) + 1
            waiting = {doc for stack in pool.stacks.values() for doc, _ in stack}
            docs = {doc: docs[doc] for doc in waiting}
            whole.clear()
            if rows:
                types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      [f.split()[0] for f in PIECES.split(", ")])

        whole: list = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py() or "").astype("<u4", copy=False).tobytes() + end
                docs[number] = doc_id.as_py(), ids
                tokens, size = len(ids) // 4, lengths[0]
                whole += [(size, [(number, start, size)]) for start in range(0, tokens - size + 1, size)]
                if tokens % size:
                    pool.add(number, tokens - tokens % size, tokens % size)
                number, gathered = number + 1, gathered + tokens
                if gathered >= GATHERED_TOKENS:
                    yield from packed(last=False)
                    gathered = 0
        yield from packed(last=True)

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, *, end_id: int = 0, lengths: tuple[int, ...] = LENGTHS,
                   step_tokens: int = STEP_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize whole documents and pack them into sequences of ``lengths`` (falling powers of two).

    Each document's ids end with ``end_id``.  Whole windows of the longest length are cut off first; the
    rest of a document goes to the shortest length that holds it.  Long sequences are filled from shorter
    documents, and a document is cut only when nothing else fills a gap, so sequences carry no padding.
    Tasks pack what they read, without a shuffle, and gather a bounded number of tokens at a time.

    Returns one row per piece: ``doc_id``, ``start`` (its document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``sequence_length``, and ``step_id``: groups of about ``step_tokens`` tokens of one length and alike
    attention cost, to be trained on together.

    A NULL or empty text is a document of the end id alone.  Repeated rows are packed each; a NULL id
    stays NULL.  Other columns are ignored.
    """
    send_fewer_rows(docs)
    run = _pack_task(read_tokenizer(tokenizer_path), end_id, tuple(lengths), step_tokens)
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(run, PIECES)
