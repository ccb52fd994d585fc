"""Language identification by compression.

Text compresses best next to text of its own language. For each language a raw-content
dictionary is cut from labelled documents; a text is compressed once with each of them,
and the language whose dictionary saves most wins. Long texts are compressed in pieces, so
that every part of the text is judged by the dictionaries and not by the text before it.
Where the best two languages are nearly equal, the answer is marked as not confident.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DOCS_PER_LANGUAGE = 400
EXCERPT_CHARS = 275
PIECE_CHARS = 1500
LEVEL = 5
MARGIN = 0.02
UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str | None) -> str:
    """Lower-cased words of letters, each between single spaces."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {words} " if words else ""


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language of the labelled ``docs``, the most frequent language first.

    It joins excerpts of ``EXCERPT_CHARS`` from at most ``DOCS_PER_LANGUAGE`` documents per
    language, chosen by the hash of their key. An excerpt comes from any place of its text,
    so that common openings do not fill the dictionary. Rows without key or language are left out,
    and so are languages whose chosen documents have no letters.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(key).isNotNull()).select(key, lang)
    number = F.row_number().over(Window.partitionBy(lang).orderBy(F.xxhash64(key), key))
    chosen = (labelled.withColumn("_number", number).where(F.col("_number") <= DOCS_PER_LANGUAGE)
              .select(key, lang).distinct())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    room = F.greatest(F.char_length(text) - 4 * EXCERPT_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(key, text), room) + 1).cast("int")
    # A few hundred keys per language, which every task can hold.
    rows = (docs.select(key, text, lang).join(F.broadcast(chosen), [key, lang])
            .select(lang, F.substring(text, start, 4 * EXCERPT_CHARS).alias("_text")).distinct().collect())
    excerpts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        excerpts.setdefault(row[0], []).append(_letters(row[1])[:EXCERPT_CHARS])
    joined = {name: "".join(parts).encode("utf-8", "replace") for name, parts in excerpts.items()}
    return {name: joined[name] for name in sorted(joined, key=lambda n: (-counts[n], n)) if len(joined[name]) >= 8}


class Judge:
    """Compressors of all languages; made once per task."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {
            name: zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False, write_checksum=False, write_dict_id=False)
            for name, data in dictionaries.items()}

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """The language, how much smaller its result is than the next one's (0 to 1), and confidence."""
        letters = _letters(text)
        if not letters or not self.compressors:
            return UNKNOWN, 0.0, False
        pieces = [letters[i:i + PIECE_CHARS].encode("utf-8", "replace") for i in range(0, len(letters), PIECE_CHARS)]
        sizes = {name: sum(len(c.compress(piece)) for piece in pieces) for name, c in self.compressors.items()}
        best = min(sizes, key=sizes.get)
        others = [size for name, size in sizes.items() if name != best]
        score = 1 - sizes[best] / min(others) if others else 1.0
        return best, score, score >= MARGIN


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``confident``.

    Only ``text`` is looked at, and all of it. Texts that are null or have no letter get
    ``und``; equal sizes go to the language that is more frequent among the labelled
    documents. Existing columns of these names are replaced.
    """
    @F.pandas_udf("lang_pred string, score double, confident boolean")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = Judge(dictionaries)
        for texts in batches:
            yield pd.DataFrame([judge(t) for t in texts], columns=["lang_pred", "score", "confident"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "confident")]
    return docs.withColumn("_judged", judged(F.col(text))).select(*kept, "_judged.*")
