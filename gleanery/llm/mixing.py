"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012), with built-in expressions alone.

Each document gets a rate, its expected number of copies. The rates are those nearest to 1 in relative entropy that
give every source its target of words. The dual of that problem has one multiplier per source, ``tilt``, and its
solution is ``rate = min(max_copies, exp(tilt * size))``. Sources and multipliers are tables, so they can be many.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from gleanery.llm.documents import IDENTITY_EXPRS, select_texts, nest_rows
from gleanery.llm.words import WORD_REGEX
from gleanery.operators.bloom import might_contain
from gleanery.operators.ordering import OrderedScan, add_row_numbers
from gleanery.operators.skew import broadcast_if_small, skew_join
from gleanery.scratch import materialize, materialize_with_metrics

TOLERANCE = 1e-3
MAX_NEWTON_STEPS = 100


def _source_key(source: str) -> Column:
    """A join key under which null is a source like any other."""
    return coalesce(concat(lit("="), source), lit("")).alias("source_key")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Each ``source`` with a ``weight`` from ``cycle`` in turn, in the order of code points and with null last."""
    sources = (
        documents.select("source").distinct().withColumn("unnamed", isnull("source"))
    )
    turn = ((col("place") - 1) % len(cycle)).cast("int")
    weight = lit([float(weight) for weight in cycle])[turn]
    return add_row_numbers(sources, [], ["unnamed", "source"], "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    length_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each document. Sizes are in words.

    The sources divide ``share`` times the size of the corpus by their ``weight`` in ``weights``. No target exceeds
    ``max_copies`` times its source; the excess goes to the others. A source without a positive weight is left out.
    Rates are tilted by ``size ** length_power``, so long documents are the first to be dropped or repeated; a power
    of 0 measures entropy per word, and gives each source one flat rate. Rates are rounded up or down so that a source
    misses its target by about half a document at most.

    Returns, per row, ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and ``taken``
    (``size`` times ``copies``), then the columns that :func:`mix_documents` joins on. Null is a source of its own.
    A text without words, null too, is not taken. Rows equal in id, source and text all count, and each is rounded
    on its own. Null ids are allowed, other columns are ignored, and an empty table gives no rows. The result
    depends on the rows and ``seed``, but not on their order: ties in the rounding fall by a hash of the document.
    Texts of any length are counted whole, and a very long one is taken or left whole.
    """
    sized = select_texts(
        documents, "string(source) AS source", *IDENTITY_EXPRS
    ).withColumn("size", regexp_count("text", lit(WORD_REGEX)).cast("bigint"))
    rows = _with_row_key(sized.drop("text")).select("*", _source_key("source"))
    histogram = materialize(
        rows.groupBy("source_key", "size").agg(expr("sum(size) AS words"))
    )

    targets, n_sources = _compute_source_targets(histogram, weights, share, max_copies)
    tilts = _solve_tilts(histogram, targets, n_sources, max_copies, length_power)
    rated = skew_join(rows, broadcast_if_small(tilts, n_sources), ["source_key"])
    rounded = _pareto_round(
        rated.withColumn("rate", _sampling_rate(max_copies, length_power)), seed
    )
    return rounded.selectExpr(
        *(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
            "size * copies AS taken",
        ),
        *("doc", "text_hash"),
    )


def mix_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of ``documents``, with all its columns, as many times as the result of :func:`plan_mix` says.

    Where only some of the rows equal in id, source and text were rounded up, a hash of all columns decides which.
    """
    identity = ["doc", "text_hash", "source_key"]
    wanted = plan.groupBy("doc", "text_hash", _source_key("source")).agg(
        expr("min(copies) AS n_each"),
        expr("sum(copies) - count(*) * min(copies) AS n_further"),
    )
    wanted, measured = materialize_with_metrics(
        wanted, n_uneven=expr("count_if(n_further > 0)")
    )
    rows = nest_rows(documents).select("*", _source_key("row.source"))
    evenly = rows.join(wanted.where("n_each > 0").hint("shuffle_hash"), identity)
    taken = evenly.selectExpr("row", "explode(sequence(1L, n_each))").select("row")
    if measured["n_uneven"]:
        uneven = wanted.where("n_further > 0")
        repeats = rows.where(
            might_contain(uneven, measured["n_uneven"], identity)
        ).join(uneven, identity)
        repeats = _with_row_key(
            repeats.withColumn("row_hash", expr("xxhash64(string(row))"))
        )
        numbered = add_row_numbers(repeats, identity, ["row_hash", "row_key"], "number")
        taken = taken.union(numbered.where("number <= n_further").select("row"))
    return taken.select("row.*")


def _with_row_key(rows: DataFrame) -> DataFrame:
    """Add a ``row_key`` that breaks ties between equal rows. It is written out, so a repeated task cannot change it."""
    return materialize(rows.withColumn("row_key", monotonically_increasing_id()))


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> tuple[DataFrame, int]:
    """Raise the words per unit of weight until the sources that are not full hold what the full ones cannot."""
    weights = (
        weights.where("weight > 0")
        .groupBy(_source_key("source"))
        .agg(expr("double(max(weight)) AS weight"))
    )
    sizes = histogram.groupBy("source_key").agg(
        expr("sum(words) AS source_size"),
        expr("try_divide(sum(double(size) * words), sum(words)) AS typical_size"),
    )
    sources, totals = materialize_with_metrics(
        sizes.join(weights, "source_key", "left").fillna({"weight": 0.0}),
        n=count("*"),
        words=F.sum("source_size"),
    )
    room = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        full = room <= level * col("weight")
        held, free_weight = sources.agg(
            F.sum(when(full, room)), F.sum(when(~full, col("weight")))
        ).first()
        higher = (
            (share * totals["words"] - (held or 0)) / free_weight
            if free_weight
            else level
        )
        if higher <= level * (1 + 1e-12):
            return (
                sources.withColumn("target", least(room, level * col("weight"))),
                totals["n"],
            )
        level = higher


def _sampling_rate(max_copies: int, length_power: float) -> Column:
    exponent = col("tilt") * F.pow("size", length_power)
    at_cap = (col("target") >= max_copies * col("source_size")) | (
        exponent >= math.log(max_copies)
    )
    return (
        when(expr("size = 0 OR target = 0"), 0.0)
        .when(at_cap, float(max_copies))
        .otherwise(exp(exponent))
    )


def _solve_tilts(
    histogram: DataFrame,
    targets: DataFrame,
    n_sources: int,
    max_copies: int,
    length_power: float,
) -> DataFrame:
    """Newton's method on the dual. One aggregate gives its gradient and its Hessian, which is diagonal.

    The cap puts kinks into the dual, so a step that would leave the interval known to hold the root halves it instead.
    """
    log_ratio = expr("coalesce(ln(try_divide(target, source_size)), 0D)")
    tilts = targets.select(
        *("source_key", "source_size", "target"),
        coalesce(log_ratio / F.pow("typical_size", length_power), lit(0.0)).alias(
            "tilt"
        ),
        least(log_ratio, lit(0.0)).alias("low"),
        lit(math.log(max_copies)).alias("high"),
    )
    settled = f"abs(gradient) <= {TOLERANCE} * target"
    for _ in range(MAX_NEWTON_STEPS):
        rated = skew_join(
            histogram, broadcast_if_small(tilts, n_sources), ["source_key"]
        )
        by_source = rated.withColumn(
            "rate", _sampling_rate(max_copies, length_power)
        ).groupBy(*tilts.columns)
        slopes = by_source.agg(
            expr("sum(words * rate) - target AS gradient"),
            expr(
                f"sum(if(rate < {max_copies}, words * rate * pow(size, {length_power}), 0)) AS hessian"
            ),
            expr("target - sum(words * floor(rate)) AS words_to_round_up"),
        )
        slopes, measured = materialize_with_metrics(
            slopes, n_open=expr(f"count_if(NOT {settled})")
        )
        if not measured["n_open"]:
            return slopes.select(
                "source_key", "source_size", "target", "tilt", "words_to_round_up"
            )
        narrowed = slopes.withColumns(
            {
                "low": expr("if(gradient < 0, tilt, low)"),
                "high": expr("if(gradient > 0, tilt, high)"),
                # Single precision hides the order in which the sums were added up, so that reruns agree.
                "step": expr("double(float(tilt - try_divide(gradient, hessian)))"),
            }
        )
        moved = f"CASE WHEN {settled} THEN tilt WHEN step > low AND step < high THEN step ELSE (low + high) / 2 END"
        tilts = narrowed.withColumn("tilt", expr(moved)).select(*tilts.columns)
    raise ArithmeticError(f"The rates did not settle in {MAX_NEWTON_STEPS} steps.")


def _pareto_round(rated: DataFrame, seed: int) -> DataFrame:
    """Round rates up in Pareto order (Rosén, 1997) until the source has its words, and the others down.

    That order is random, with a document's chance of being reached close to the fraction of its rate.
    """
    luck = (
        shiftrightunsigned(xxhash64(lit(seed), "doc", "text_hash"), 12) + 0.5
    ) / 2.0**52
    fraction = col("rate") - floor("rate")
    turn = coalesce(
        try_divide(luck * (1 - fraction), (1 - luck) * fraction), lit(math.inf)
    )
    scan = OrderedScan(["source_key"], ["turn", "doc", "text_hash", "row_key"])
    summed = scan.with_running_sum(
        scan.slice(rated.withColumn("turn", turn)), "reached", col("size")
    )
    return summed.withColumn(
        "copies",
        expr("if(reached - size / 2 <= words_to_round_up, ceil(rate), floor(rate))"),
    )
