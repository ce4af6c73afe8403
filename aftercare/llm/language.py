"""Compression-based language identification: a text compresses best with its own language's dictionary."""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    length,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from aftercare.errors import DataCheckError
from aftercare.functions.randomness import seeded_uniform
from aftercare.llm.batches import cache_per_worker, make_text_udf
from aftercare.llm.expressions import id_nulls_last, with_struct_fields
from aftercare.llm.fitting import Model
from aftercare.schema import SEED

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PASSAGES_PER_LANGUAGE = 768
PASSAGE_BYTES = 512
MIN_MARGIN = 0.01

# Compression block size. In larger blocks, a text would match against itself rather than the dictionary.
_BLOCK_BYTES = 2048
# Without compressible padding, a short block is stored uncompressed and has the same size under every dictionary.
_PADDING = b" " * 40
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
_PREDICTION_SCHEMA = (
    "language string, closest_language string, margin double, score double"
)


@dataclass(frozen=True)
class LanguageModel(Model):
    """Language identifier with one raw-text compression dictionary per language, most frequent language first."""

    dictionaries: dict[str, str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        passages_per_language: int = PASSAGES_PER_LANGUAGE,
        max_languages: int = MAX_LANGUAGES,
        seed: int = SEED,
    ) -> "LanguageModel":
        """Sample at most ``passages_per_language`` passages of ``PASSAGE_BYTES`` bytes for each ``lang``.

        Passages are hashed into buckets and a seeded key selects one from each, so a task shuffles
        at most one passage per bucket. Rows with a null ``lang`` or ``text`` are ignored.
        """
        labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
        sizes_df = labelled.groupBy("lang").agg(
            F.sum(octet_length("text")).alias("n_bytes")
        )
        sizes = dict(sizes_df.orderBy(desc("n_bytes"), "lang").take(max_languages + 1))
        if len(sizes) > max_languages:
            raise DataCheckError(
                f"the documents name more than {max_languages} languages"
            )
        if not sizes:
            return cls({})

        # Downsample first, so only about eight passages per bucket are extracted and compared.
        fractions = [
            8.0 * passages_per_language * PASSAGE_BYTES / max(n_bytes, 1)
            for n_bytes in sizes.values()
        ]
        fraction = map_from_arrays(lit(list(sizes)), lit(fractions))[col("lang")]
        start = explode(
            sequence(lit(1), greatest(length("text"), lit(1)), lit(PASSAGE_BYTES))
        )
        sample_key = seeded_uniform(xxhash64("id", "start"), "language", seed)
        # Cast to binary because seeking to a character in a string takes time linear in its offset.
        passages = labelled.select(
            "lang", col("text").cast("binary"), id_nulls_last().alias("id")
        )
        passages = passages.withColumn("start", start).withColumn("lot", sample_key)
        passage = substring("text", col("start"), PASSAGE_BYTES).alias("passage")
        bucket = pmod(xxhash64("passage"), lit(passages_per_language)).alias("slot")
        buckets = (
            passages.filter(col("lot") < fraction)
            .select("lang", "lot", passage)
            .groupBy("lang", bucket)
        )

        content = {language: [] for language in sizes}
        for language, _, (_, text) in sorted(
            buckets.agg(F.min(struct("lot", "passage"))).collect()
        ):
            content[language].append(text.decode(errors="ignore"))
        return cls({language: " ".join(texts) for language, texts in content.items()})

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Add ``closest_language``, its ``margin`` and ``score``, and the predicted ``language``.

        The margin is the fraction of bytes that the closest language saves over the runner-up. Below ``min_margin``
        the prediction is ``und``. The score, from 0 to 1, is the closest language's normalised weight, where each
        extra compressed byte halves a language's weight. Ties go to the more frequent language.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        get_classifier = cache_per_worker(
            docs.sparkSession,
            partial(_CompressionClassifier, self.dictionaries, min_margin),
        )
        predict_udf = make_text_udf(
            lambda texts: get_classifier().verdicts(texts), _PREDICTION_SCHEMA
        )
        return with_struct_fields(docs, predict_udf("text"))


def _normalise_text(text: str) -> bytes:
    """Lowercase the text and replace ASCII digits and punctuation, which carry little signal, with spaces."""
    return b" ".join(text.lower().encode().translate(_TO_SPACES).split()).join(
        [b" ", b" "]
    )


def _build_compressor(content: str) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        5, min_match=4, window_log=20, hash_log=17
    )
    dictionary = zstandard.ZstdCompressionDict(
        _normalise_text(content), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class _CompressionClassifier:
    def __init__(self, dictionaries: dict[str, str], min_margin: float) -> None:
        self._languages = list(dictionaries)
        self._min_margin = min_margin
        self._compressors = list(map(_build_compressor, dictionaries.values()))

    def verdicts(self, texts: pa.Array) -> pa.Array:
        columns = zip(*map(self._verdict, texts.to_pylist()))
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), _PREDICTION_SCHEMA.split()[::2]
        )

    def _verdict(self, text: str | None) -> tuple[str, str, float, float]:
        if not self._languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, UNDETERMINED, 0.0, 0.0
        data = _normalise_text(text)
        blocks = [
            data[start : start + _BLOCK_BYTES] + _PADDING
            for start in range(0, len(data), _BLOCK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in self._compressors
        ]
        min_size, *other_sizes = sorted(sizes)
        closest = self._languages[sizes.index(min_size)]
        margin = 1 - min_size / other_sizes[0] if other_sizes else 1.0
        score = 1 / sum(0.5 ** (size - min_size) for size in sizes)
        return (
            closest if margin >= self._min_margin else UNDETERMINED,
            closest,
            margin,
            score,
        )
