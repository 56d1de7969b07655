"""Language identification by compression.

For each language, pieces of its texts form a zstandard raw-content dictionary.
A text is cut into windows, every window is compressed once per dictionary, and
the language whose dictionary gives the smallest total wins: a dictionary helps
most with text that repeats its words.  When the runner-up is nearly as small,
the text is rejected: its language is probably none of those learned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import per_batch

PIECES = 64
PIECE_CHARS = 400
WINDOW_BYTES = 512
UNKNOWN = "und"
# Least lead of the best language, as a share of the compressed bytes beyond the first
# 32.  Of sample texts, 1 in 100 in a learned language and 19 in 20 in another one
# stay below.
LEAST_LEAD = 0.05
FREE_BYTES = 32
# ASCII bytes other than a-z only separate words; bytes of other characters stay.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def sampled_pieces(texts: DataFrame, label: str, pieces: int = PIECES) -> DataFrame:
    """At most ``pieces`` passages of up to 400 characters per value of ``label``,
    from different texts (column ``text``).

    Texts are dealt into ``pieces`` slots by a hash and the smallest hash of a
    slot wins, so copies of one text count once and no row order matters.
    """
    mark = F.xxhash64("text")
    start = F.pmod(F.xxhash64(mark), F.greatest(F.length("text") - PIECE_CHARS, F.lit(1))) + 1
    return (
        texts.where(F.col(label).isNotNull() & (F.length("text") > 0))
        .select(
            label,
            F.pmod(mark, F.lit(pieces)).alias("slot"),
            F.struct(mark.alias("mark"), F.substring("text", start.cast("int"), F.lit(PIECE_CHARS)).alias("piece")).alias("x"),
        )
        .groupBy(label, "slot")
        .agg(F.min("x").alias("x"))
        .select(label, "slot", "x.piece")
    )


def _letters(text: str) -> bytes:
    """The text's words in lower case; digits and ASCII symbols only separate them."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Dictionary content per language from rows whose language is known.

    Uses at most 64 passages of 400 characters per language; rows without text
    or language teach nothing.
    """
    texts = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    found: dict[str, list[bytes]] = {}
    for lang, _, piece in sorted(sampled_pieces(texts, "lang").collect()):
        found.setdefault(lang, []).append(_letters(piece))
    return {lang: b" ".join(pieces) for lang, pieces in found.items()}


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=6)
    return zstandard.ZstdCompressor(level=6, dict_data=data, write_content_size=False, write_dict_id=False)


def _compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    return {lang: _compressor(dictionaries[lang]) for lang in sorted(dictionaries)}


def _classify(ids: pa.Array, texts: pa.Array, by_language: dict[str, zstandard.ZstdCompressor]) -> dict:
    languages, compressors = list(by_language), list(by_language.values())
    out: dict = {"id": ids, "lang_pred": [], "score": [], "margin": [], "lead": []}
    for text in texts.to_pylist():
        if not languages or not text or not any(map(str.isalpha, text)):
            best, score, margin, lead = UNKNOWN, 0.0, 0, 0.0
        else:
            data = _letters(text)
            windows = [data[i : i + WINDOW_BYTES] for i in range(0, len(data), WINDOW_BYTES)]
            sizes = np.array([sum(len(c.compress(w)) for w in windows) for c in compressors])
            order = np.argsort(sizes, kind="stable")
            best = languages[order[0]]
            margin = int(sizes[order[1]] - sizes[order[0]]) if len(order) > 1 else len(data)
            score = float(1 / np.exp(np.clip(sizes.min() - sizes, -50, 0)).sum())
            lead = margin / max(1, int(sizes.min()) - FREE_BYTES) if margin else 0.0
        out["lang_pred"].append(best)
        out["score"].append(score)
        out["margin"].append(margin)
        out["lead"].append(lead)
    return out


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
    least_lead: float = LEAST_LEAD,
) -> DataFrame:
    """``id_col``, ``lang_pred``, ``score``, ``margin`` and ``rejected`` per row.

    ``margin`` is by how many bytes the best language beats the next.  The text is
    ``rejected`` when that is nothing, or less than ``least_lead`` of its compressed
    length beyond 32 bytes.  ``score`` weighs languages by
    ``exp(-bytes)`` and gives the best one's share.  A text that is NULL or has
    no letter is ``und`` with score 0 and rejected; ties go to the language that
    sorts first.  Repeated rows are classified alike, and other columns are
    not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, lang_pred string, score double, margin long, lead double"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(per_batch(_classify, ["id", "text"], schema, dictionaries, prepare=_compressors), schema).select(
        F.col("id").alias(id_col), "lang_pred", "score", "margin",
        ((F.col("lead") == 0) | (F.col("lead") < least_lead)).alias("rejected"),
    )


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", least_lead: float = LEAST_LEAD) -> DataFrame:
    """The rows of ``docs``, all columns, whose language is not rejected."""

    def kept(batches):
        by_language = _compressors(dictionaries)
        for batch in batches:
            if batch.num_rows:
                found = _classify(batch[text_col], batch[text_col], by_language)
                yield batch.filter(pa.array([lead > 0 and lead >= least_lead for lead in found["lead"]]))

    return docs.mapInArrow(kept, docs.schema)
