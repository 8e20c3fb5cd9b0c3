"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

A source's target is first filled with whole copies of all its documents. The remainder is a fixed-size sample without
replacement: each document has an inclusion probability p proportional to its word count and a random number u, and
those with the smallest (u / (1 - u)) / (p / (1 - p)) are selected. Each source is stratified by document length, so a
fixed document count also gives a nearly fixed word count, and the mix preserves the source's length distribution.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from slopewise.llm.corpus import count_words, document_id, document_text
from slopewise.operators.lookup import join_lookup
from slopewise.operators.positions import number_rows
from slopewise.storage.folders import checkpoint

_STRATUM_KEYS = ["source", "length_class"]
_CLASSES_PER_DOUBLING = 2


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources: each input row with its number of copies."""

    rows: DataFrame

    def report(self) -> DataFrame:
        """Return one record per input row.

        Columns: ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and ``copies``.
        """
        return self.rows.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated ``copies`` times."""
        return self.rows.select(
            "row", explode(array_repeat(lit(0), col("copies")))
        ).select("row.*")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> Mix:
    """Sample `total_ratio` times the corpus word count, allocated across ``source`` values by weight.

    `weights` has columns ``source`` and ``weight``. Null is a valid source, sources without a positive weight are not
    sampled, and multiple weights for one source are summed. Each document is capped at `max_copies` copies, and any
    resulting shortfall is redistributed to the other sources. Documents without words get only the whole copies.
    Sampling is deterministic, as the draw depends only on id, text and seed. Duplicate rows tie, and ties at the cutoff
    are broken so that the sample size is not exceeded. Null texts count as zero words and long texts are not truncated.
    Ids may be null, other columns are passed through, and empty input returns an empty mix.

    No source is sorted in a single task, and the texts are joined only to a table with one row per stratum.
    """
    rows = documents.select(
        document_id(),
        col("source").cast("string"),
        count_words(document_text()).alias("size"),
        (
            (
                shiftrightunsigned(
                    xxhash64(lit(seed), document_id(), document_text()), 12
                )
                + 0.5
            )
            / 2**52
        ).alias("u"),
        struct("*").alias("row"),
    ).withColumn("length_class", floor(_CLASSES_PER_DOUBLING * log2(col("size") + 1)))
    sizes = checkpoint(rows.select(*_STRATUM_KEYS, "size", "u"))

    strata = sizes.groupBy(*_STRATUM_KEYS).agg(
        count("*").alias("members"),
        F.sum("size").alias("words"),
        F.sum((col("size") * col("size")).cast("decimal(28,0)"))
        .cast("double")
        .alias("squares"),
    )
    sources = strata.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        sort_array(
            collect_list(struct("length_class", "members", "words", "squares")), False
        ).alias("strata"),
    )
    strata = checkpoint(
        _sample_sizes(_with_targets(sources, weights, total_ratio, max_copies))
    )
    plan = join_lookup(strata, _cutoff_ranks(sizes, strata), _STRATUM_KEYS)

    is_sampled = coalesce(_pareto_rank() <= col("last_rank"), lit(False))
    flagged = join_lookup(
        rows, plan, _STRATUM_KEYS, "inner", row_count="members"
    ).withColumn("drawn", is_sampled)
    if not plan.where("last_places < last_rows").isEmpty():
        flagged = _break_ties(flagged)
    return Mix(
        flagged.withColumn("copies", col("whole_copies") + col("drawn").cast("int"))
    )


def cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning `weights` round-robin to sources in code point order, nulls last."""
    sources = (
        documents.select(col("source").cast("string"))
        .distinct()
        .withColumn("unnamed", isnull("source"))
    )
    numbered = number_rows(sources, [], ["unnamed", "source"], "place")
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_idx).alias("weight"),
    )


def _with_targets(
    sources: DataFrame, weights: DataFrame, total_ratio: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources absorb the budget."""
    weights = weights.where("weight > 0").groupBy(
        col("source").cast("string").alias("source")
    )
    weighted = join_lookup(
        sources, weights.agg(F.sum("weight").cast("double").alias("weight")), ["source"]
    )
    sources = checkpoint(
        weighted.fillna({"weight": 0.0}).withColumn(
            "most", max_copies * col("source_size")
        )
    )

    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * scale >= col("most")
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, col("most")))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * scale, col("most"))
            )
        scale = max(scale, (total_ratio * total_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _sample_sizes(sources: DataFrame) -> DataFrame:
    """Return one row per stratum with ``whole_copies`` and ``sample_size``.

    The remainder is allocated to strata in descending order of document length, so rounding errors carry over to
    strata with shorter documents.
    """
    whole_copies = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    initial_state = struct(
        (col("target") - whole_copies * col("source_size")).alias("needed"),
        col("source_size").alias("left"),
        array().cast("array<bigint>").alias("sizes"),
    )

    def allocate_stratum(state: Column, stratum: Column) -> Column:
        fraction = least(
            greatest(try_divide(state["needed"], state["left"]), lit(0.0)), lit(1.0)
        )
        words_per_draw = coalesce(
            try_divide(stratum["squares"], stratum["words"]), lit(1.0)
        )
        sample_size = F.round(fraction * stratum["words"] / words_per_draw).cast(
            "bigint"
        )
        return struct(
            (
                state["needed"] - least(sample_size * words_per_draw, stratum["words"])
            ).alias("needed"),
            (state["left"] - stratum["words"]).alias("left"),
            array_append(state["sizes"], sample_size).alias("sizes"),
        )

    allocated = sources.withColumn(
        "sample_size", aggregate("strata", initial_state, allocate_stratum)["sizes"]
    )
    cols = ["source", "source_size", "target"]
    strata = allocated.select(
        *cols,
        whole_copies.alias("whole_copies"),
        inline(arrays_zip("strata", "sample_size"))
    )
    return strata.select(
        *cols,
        "whole_copies",
        "sample_size",
        "strata.length_class",
        "strata.members",
        "strata.words"
    )


def _pareto_rank() -> Column:
    """Return the random odds divided by the inclusion odds: 0 if the inclusion probability is 1, null if it is 0."""
    p = least(
        zeroifnull(try_divide(col("sample_size") * col("size"), "words")), lit(1.0)
    )
    return try_divide(col("u") * (1 - p), (1 - col("u")) * p)


def _cutoff_ranks(sizes: DataFrame, strata: DataFrame) -> DataFrame:
    """Compute ``last_rank``, the rank value of the last selected document, for each sampled stratum.

    ``last_rows`` counts the rows tied at that value, and ``last_places`` is how many of them fit in the sample. A
    stratum's n documents are counted in a histogram of about sqrt(n) bins, and only the cutoff bin is sorted.
    """
    sampled = strata.where("sample_size > 0").select(
        *_STRATUM_KEYS, "sample_size", "members", "words"
    )
    ranked = join_lookup(
        sizes, sampled, _STRATUM_KEYS, "inner", row_count="members"
    ).withColumn("rank", _pareto_rank())
    ranked = ranked.withColumn(
        "bin", floor(sqrt("members") * col("rank") / (1 + col("rank")))
    )

    def find_cutoff(df: DataFrame, order_col: str, quota_col: str) -> DataFrame:
        counts = df.groupBy(*_STRATUM_KEYS, quota_col, order_col).agg(
            count("*").alias("inside")
        )
        n_preceding = F.sum("inside").over(
            Window.partitionBy(*_STRATUM_KEYS).orderBy(order_col)
        ) - col("inside")
        counts = counts.select(
            *_STRATUM_KEYS,
            order_col,
            "inside",
            (col(quota_col) - n_preceding).alias("missing")
        )
        return counts.where("missing BETWEEN 1 AND inside")

    cutoff_bins = join_lookup(
        ranked,
        find_cutoff(ranked, "bin", "sample_size"),
        [*_STRATUM_KEYS, "bin"],
        "inner",
        row_count="inside",
    )
    return find_cutoff(cutoff_bins, "rank", "missing").toDF(
        *_STRATUM_KEYS, "last_rank", "last_rows", "last_places"
    )


def _break_ties(df: DataFrame) -> DataFrame:
    """Fill each sample's remaining slots from the rows tied at the cutoff, in hash order. Only those are shuffled."""
    is_tied = (col("last_places") < col("last_rows")) & (
        _pareto_rank() == col("last_rank")
    )
    tied = df.where(is_tied).withColumn("content", xxhash64(col("row").cast("string")))
    tied = number_rows(tied, _STRATUM_KEYS, ["content"], "place").withColumn(
        "drawn", col("place") <= col("last_places")
    )
    return df.where(~coalesce(is_tied, lit(False))).union(tied.select(*df.columns))
