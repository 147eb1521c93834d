"""Distinguish random strings from ordinary identifiers using two first-order character Markov models.

Training and scoring use only Spark's built-in functions. The fitted model is a lookup table of a few thousand values.
"""

from __future__ import annotations

import json
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.expressions import indexes, let
from barloom.llm.tables import select_texts

# Characters used in keys and identifiers. State 0 represents the start of a token and any out-of-alphabet character.
ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_NUM_STATES = len(ALPHABET) + 1
_SMOOTHING = 0.5

# Common words in source code and URLs, used to generate synthetic identifiers.
_IDENTIFIER_WORDS = """
    abstract account action adapter add address api application array async attribute auth backup base batch binary
    block body buffer build button cache callback change check child class click client column command component config
    connection content context controller copy count create current custom data default delete dialog display docs
    download element enable engine entry error event exception export factory field file filter find format frame
    function get global graph group handler header helper http image import index info input install instance item java
    job json key label layout length library link list load local lock logger main manager map max memory message
    method model module name network next node number object offset option order output package page parent parse path
    pool process product project property proxy public query queue read record release remove request resource response
    result return row schema search security select server service session set size source start state status stream
    string system table target task template test text thread time type update url user util value version view widget
    window with worker write xml zone
""".split()
# Platform names as they appear in paths and package names.
_PLATFORMS = "x86_64-linux-gnu aarch64-linux-gnu i386 amd64 arm64 win32 manylinux2014_x86_64 python3".split()


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 likelihood ratio of each state transition, for random versus ordinary strings."""

    log_ratios: tuple[float, ...]

    def bits(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in bits: positive if it looks random, and 0 if it is empty."""
        lookup_table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transition_ids(token),
            F.lit(0.0),
            lambda acc, transition: acc + F.get(lookup_table, transition),
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on rows of ``token`` and ``is_random``.

    Rows with a null in either column are ignored. Empty input produces a model that scores every token as 0.
    """
    transitions = samples.dropna(subset=["token", "is_random"]).select(
        "is_random", F.explode(_transition_ids(F.col("token")))
    )
    counts = {label: [_SMOOTHING] * _NUM_STATES**2 for label in (True, False)}
    for label, transition, count in (
        transitions.groupBy("is_random", "col").count().collect()
    ):
        counts[label][transition] += count

    def compute_log_probs(transition_counts: list[float]) -> list[float]:
        totals = [
            sum(transition_counts[state * _NUM_STATES : (state + 1) * _NUM_STATES])
            for state in range(_NUM_STATES)
        ]
        return [
            math.log2(count / totals[transition // _NUM_STATES])
            for transition, count in enumerate(transition_counts)
        ]

    log_prob_pairs = zip(
        compute_log_probs(counts[True]), compute_log_probs(counts[False])
    )
    log_ratios = [round(random - ordinary, 4) for random, ordinary in log_prob_pairs]
    # Cap self-transitions at 0, otherwise long placeholders and separator lines would be flagged as keys.
    log_ratios[:: _NUM_STATES + 1] = [
        min(log_ratio, 0.0) for log_ratio in log_ratios[:: _NUM_STATES + 1]
    ]
    return RandomnessModel(tuple(log_ratios))


def build_training_samples(
    docs: DataFrame,
    max_docs: int = 500,
    words_per_doc: int = 100,
    n_synthetic: int = 5000,
) -> DataFrame:
    """Build labeled training samples for an unlabeled corpus, with the output size bounded by the three parameters.

    Non-random samples are up to ``words_per_doc`` words from each of up to ``max_docs`` documents sampled by id hash,
    their uppercase forms, and ``n_synthetic`` generated identifiers, numbers, paths and dated names in several styles.
    Random samples are ``n_synthetic`` digests in each of the encodings commonly used for keys.
    """
    # Downsample before the limit, otherwise every partition would send max_docs texts to a single task.
    downsampled = select_texts(docs).filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(docs.count(), 1))) < max_docs
    )
    sampled_docs = downsampled.orderBy(F.hash("doc_id"), "text").limit(max_docs)
    words = F.array_distinct(
        F.regexp_extract_all(
            "text", F.lit(r"(?<![\w+/])[A-Za-z][a-z]{4,}(?![\w+/])"), 0
        )
    )
    words = sampled_docs.select(
        F.explode(F.slice(words, 1, words_per_doc)).alias("word")
    )
    seeds = docs.sparkSession.range(n_synthetic, numPartitions=1)

    def label_tokens(df: DataFrame, tokens: list[Column], is_random: bool) -> DataFrame:
        return df.select(
            F.explode(F.array(*tokens)).alias("token"),
            F.lit(is_random).alias("is_random"),
        )

    word_samples = label_tokens(words, [F.col("word"), F.upper("word")], False)
    return word_samples.union(
        label_tokens(seeds, _generate_identifiers(seeds.id), False)
    ).union(label_tokens(seeds, _keys(seeds.id), True))


def _transition_ids(token: Column) -> Column:
    """Return the lookup table index of each state transition in a token."""

    def encode_transitions(state_ids: Column) -> Column:
        return F.transform(
            indexes(F.size(state_ids) - 1),
            lambda i: state_ids[i] * _NUM_STATES + state_ids[i + 1],
        )

    characters = F.regexp_extract_all(token, F.lit("(?s)."), 0)
    states = F.transform(
        characters, lambda character: F.position(character, F.lit(ALPHABET))
    )
    return let(F.concat(F.array(F.lit(0)), states), encode_transitions)


def _generate_identifiers(seed: Column) -> list[Column]:
    vocabulary = F.split(F.lit(" ".join(_IDENTIFIER_WORDS)), " ")
    words = [
        vocabulary[F.pmod(F.hash(seed, F.lit(i)), F.lit(len(_IDENTIFIER_WORDS)))]
        for i in range(3)
    ]
    number = F.crc32(seed.cast("string")).cast("string")
    snake_case = F.concat_ws("_", *words)
    pascal_case = F.concat(*map(F.initcap, words))
    numbered = F.concat_ws(
        "-", words[0], F.substring(number, 1, 4), F.concat_ws("_", number, words[1])
    )
    delimited = [F.concat_ws(separator, *words) for separator in "-/"]
    camel_case = F.concat(words[2], pascal_case, (seed % 64).cast("string"))
    platform = F.split(F.lit(" ".join(_PLATFORMS)), " ")[seed % len(_PLATFORMS)]
    path = F.format_string("/usr/lib/%s/lib%s%d", platform, words[0], seed % 10)
    timestamp = F.timestamp_add(
        "SECOND", F.crc32(number) % 10**9, F.to_timestamp_ntz(F.lit("2000-01-01"))
    )
    dated = [
        F.concat_ws("_", words[1], F.date_format(timestamp, fmt))
        for fmt in ("yyyy-MM-dd'T'HHmmss'Z'", "yyyyMMdd")
    ]
    return [
        snake_case,
        F.upper(snake_case),
        pascal_case,
        camel_case,
        numbered,
        *delimited,
        number,
        F.array(path, *dated)[seed % 3],
    ]


def _keys(seed: Column) -> list[Column]:
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 42)
    alphanumeric = F.translate(base64, "+/", "")
    url_safe = F.translate(F.reverse(base64), "+/", "-_")
    hexadecimal = F.substring(digest, 1, 20)
    return [
        base64,
        url_safe,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
        hexadecimal,
        F.upper(hexadecimal),
    ]
