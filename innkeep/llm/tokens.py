"""Token counts of whole texts, with huge texts counted in overlapping chunks.

A huge text is cut where two overlapping chunks agree: the end of one chunk
and the start of the next are both encoded with offsets, and the cut is a place
in the overlap where both have a token boundary and where no token can cross
(white space after something else).  Tokens on each side of such a place don't
depend on the other side, so the counts add up to the count of the whole text.
Where an overlap holds no such place, it is widened until one is found or the
text ends.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Characters in a chunk of a huge text, and in the first overlap tried.
CHUNK, OVERLAP = 65_536, 256
# Pieces of text whose token counts a Python worker remembers.
REMEMBERED = 400_000
# White space and what follows it, up to the next white space.
PIECE = re.compile(r"\s*\S+|\s+")
# Characters that Python takes for white space and tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")


class Encoder:
    """Counts and token boundaries of one tokenizer file (``.json``: tokenizers, ``.model``: sentencepiece)."""

    def __init__(self, path: str):
        self.known: dict[str, int] = {}
        if path.endswith(".model"):
            import sentencepiece

            self.pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self.by_piece = False
            # A model may put a space before every text; a chunk that starts with its own then has to lose it.
            self.skip = int(self.encoded([" a"]) != self.encoded(["a"]))
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            self.pieces, self.skip = None, 0
            self.tokenizer = Tokenizer.from_file(path)
            made = json.loads(self.tokenizer.to_str())
            split = made["pre_tokenizer"] or {}
            # Byte-level splitting never lets a token start before white space and end after it.
            self.by_piece = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not made["normalizer"]

    def encoded(self, texts: list[str]) -> list[int]:
        if self.pieces:
            return [len(x) for x in self.pieces.encode(texts, num_threads=1)]
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text, each encoded once for every different piece where the tokenizer allows it."""
        if not self.by_piece:
            return self.encoded(texts)
        split = [[t] if SEPARATORS.search(t) else PIECE.findall(t) for t in texts]
        out = []
        for pieces in split:
            found = list(map(self.known.get, pieces))
            if None in found:
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                new = [p for p in dict.fromkeys(pieces) if p not in self.known]
                self.known.update(zip(new, self.encoded(new), strict=True))
                found = map(self.known.__getitem__, pieces)
            out.append(sum(found))
        return out

    def boundaries(self, text: str) -> set[int]:
        """Where tokens of ``text`` start, in characters."""
        if self.pieces:
            surfaces = (p.surface for p in self.pieces.encode(text, return_type="proto").pieces)
            return set(accumulate(map(len, surfaces), initial=0))
        return {a for a, _ in self.tokenizer.encode(text, add_special_tokens=False).offsets}


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def common_boundary(text: str, start: int, end: int, coder: Encoder, reach: int) -> int | None:
    """The last place in ``start`` to ``end`` where the chunks on both sides have a boundary that no token can cross."""
    before, after = max(0, start - reach), min(len(text), end + reach)
    left = {before + p for p in coder.boundaries(text[before:end])}
    right = {start + p for p in coder.boundaries(text[start:after])}
    # A token may be said to start at its white space or behind it.
    both = (left | {p - 1 for p in left}) & (right | {p - 1 for p in right})
    return max((p for p in both if start < p < end and (text[p] == " " or text[p] == "\n" and not coder.skip) and not text[p - 1].isspace() and not SEPARATORS.match(text[p - 1]) and not text[p + 1].isspace()), default=None)


def chunks(text: str, coder: Encoder, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """``text`` cut into pieces whose token counts add up to that of the whole."""
    cuts, width = [0], overlap
    while len(text) - cuts[-1] > chunk:
        start = cuts[-1] + max(1, chunk - width)
        end = start + width
        if end + 1 >= len(text):
            break
        cut = common_boundary(text, start, end, coder, overlap)
        if cut is None:
            width *= 2
            if start == cuts[-1] + 1:  # the overlap has reached the last cut: look further on
                chunk *= 2
            continue
        cuts.append(cut)
        width = overlap
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def long_count(text: str, coder: Encoder, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a huge text, counted chunk by chunk."""
    first, *rest = chunks(text, coder, chunk, overlap)
    return sum(coder.counts([first, *(part[coder.skip :] for part in rest)]))


def _count_batches(batches: Iterator[pa.RecordBatch], path: str, limit: int, chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    coder = encoder(path)
    for batch in batches:
        column = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        counts = []
        for k in range(0, len(column), 256):
            texts = column.slice(k, 256).to_pylist()
            short = iter(coder.counts([t for t in texts if len(t) <= chunk]))
            counts += [next(short) if len(t) <= chunk else long_count(t, coder, chunk, overlap) for t in texts]
        n = pa.array(counts, pa.int64())
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_bytes": pc.binary_length(column).cast(pa.int64()),
                "n_tokens": n,
                "over_limit": pc.greater(n, limit),
            }
        )


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Tokens of every text as the tokenizer file ``tokenizer`` gives them, without added special tokens.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).  A null text
    counts as an empty one.  The file must lie at the same path on every
    executor.  Other columns of ``docs`` are ignored.
    """
    kind = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select("doc_id", "text").mapInArrow(lambda b: _count_batches(b, tokenizer, limit, chunk, overlap), kind)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE token counts of the whole ``documents`` table; ``TOKENIZER_DIR`` names the folder of the tokenizer."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
