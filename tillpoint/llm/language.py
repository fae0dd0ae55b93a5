"""Language identification by compression.

For every language some labelled text becomes a zstandard raw-content
dictionary. A text is compressed with each dictionary, and the one that leaves
the fewest bytes names the language. When the runner-up is about as good, the
prediction is marked as not accepted.
"""

from __future__ import annotations

from itertools import groupby, islice

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.batches import map_slices

SAMPLE_PIECES = 400
PIECE_CHARS = 1_000
PIECE_BYTES = 4096
LEVEL = 3
NARROW_MARGIN = 0.01
UNKNOWN = "und"

_LETTERS = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def letters(text: str | None) -> bytes:
    """Lower-case words only, runs of one word once: case, digits, signs and repeats say little about the language."""
    return b" ".join([word for word, _ in groupby((text or "").lower().encode().translate(_LETTERS).split())])


def learn(labelled: DataFrame, lang: str = "lang", text: str = "text", sample_pieces: int = SAMPLE_PIECES, piece_chars: int = PIECE_CHARS) -> dict[str, bytes]:
    """Dictionary content per language, from a bounded sample of labelled rows.

    Whole texts are cut into pieces of ``piece_chars`` characters. The sample has
    for each language the ``sample_pieces`` distinct pieces with the smallest
    hashes, so every part of a text can be in it, copies count once, and it is
    the same however the table is partitioned. Null labels and texts are not
    used.
    """
    rows = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).where("lang is not null and text is not null")
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{piece_chars}}}"), F.lit(0))
    pieces = rows.select("lang", F.explode(cut).alias("piece")).withColumn("hash", F.xxhash64("piece"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    # only hashes are shuffled to choose; the pieces are read again, beside at most sample_pieces hashes a language
    chosen = pieces.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= sample_pieces)
    found = pieces.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "place").agg(F.min("piece").alias("piece"))
    texts: dict[str, list[bytes]] = {}
    for row in found.orderBy("lang", F.desc("place")).collect():
        texts.setdefault(row["lang"], []).append(letters(row["piece"]))
    return {k: b" ".join(v) for k, v in sorted(texts.items())}


class Identifier:
    """Compresses texts with every language's dictionary."""

    def __init__(self, content: dict[str, bytes]):
        self._coders = []
        for lang, data in content.items():
            known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self._coders.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False).compress))

    def __call__(self, texts: list[str | None]) -> list[list]:
        return [list(column) for column in zip(*map(self._identify, texts), strict=True)]

    def _identify(self, text: str | None) -> tuple[str, float, bool]:
        data = letters(text)
        if not self._coders or not data or (not any(97 <= b <= 122 for b in islice(data, 64)) and not any(map(str.isalpha, text))):
            return UNKNOWN, 0.0, False
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(compress(p)) for p in pieces), lang) for lang, compress in self._coders)
        best, second = sizes[0][0], sizes[1][0] if len(sizes) > 1 else 2 * sizes[0][0]
        margin = (second - best) / second
        return sizes[0][1], margin / (margin + NARROW_MARGIN), margin >= NARROW_MARGIN


def identify(docs: DataFrame, content: dict[str, bytes], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row.

    ``content`` comes from ``learn``. ``score`` (0 to 1) grows with the
    relative lead over the runner-up and is 0.5 at ``NARROW_MARGIN``, below
    which ``accepted`` is false; equal sizes go to the first language in
    alphabetical order. Texts that are null or have no letter, and all texts if
    nothing was learned, are ``und`` with score 0. Rows are independent; input
    columns with the added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)
    return map_slices(docs, text, "lang_pred string, score double, accepted boolean", lambda: Identifier(shared.value))
