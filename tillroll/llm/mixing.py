"""Mixing overlapping sources to target weights with as little repetition as possible."""

from __future__ import annotations

from collections import deque
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import staged

SLOTS = 4096  # seeded order is resolved in steps of this many slots


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share `total` by weight; what exceeds `most` times a size is shared out again."""
    targets, left = [0.0] * len(sizes), set(range(len(sizes)))
    while left:
        rest = total - sum(targets[i] for i in range(len(sizes)) if i not in left)
        scale = rest / sum(weights[i] for i in left)
        over = {i for i in left if weights[i] * scale > most * sizes[i]}
        for i in over or left:
            targets[i] = most * sizes[i] if over else weights[i] * scale
        left = left - over if over else set()
    return targets


def route_words(patterns: dict[tuple, int], quotas: dict, copies: int) -> dict[tuple, dict]:
    """Minimum-cost flow of words from membership patterns to source quotas.

    patterns: words available under each set of sources; quotas: words wanted per source.
    The r-th copy of a word costs more than the (r-1)-th, so the cost is convex: all flow
    that needs no repetition is routed first, then capacity for one more copy is opened
    and augmented, which is the order of successive shortest paths. Returns the words
    that each pattern gives each of its sources.
    """
    flow = {p: dict.fromkeys(p, 0) for p in patterns}
    wanted = dict(quotas)
    members = {s: [p for p in patterns if s in p] for s in quotas}
    for _ in range(copies):
        spare = dict(patterns)
        for start in patterns:
            while spare[start]:
                # Breadth-first search for a source with open quota, over patterns that can
                # hand over words they now give to a source this pattern also belongs to.
                came, queue, end = {start: None}, deque([start]), None
                seen = {}
                while queue and end is None:
                    pattern = queue.popleft()
                    for source in pattern:
                        if source in seen or source not in wanted:
                            continue
                        seen[source] = pattern
                        if wanted[source] > 0:
                            end = source
                            break
                        for other in members[source]:
                            if other not in came and flow[other][source] > 0:
                                came[other] = source
                                queue.append(other)
                if end is None:
                    break
                steps, source, amount = [], end, min(spare[start], wanted[end])
                while True:
                    pattern = seen[source]
                    steps.append((pattern, source, came[pattern]))
                    if came[pattern] is None:
                        break
                    amount = min(amount, flow[pattern][came[pattern]])
                    source = came[pattern]
                for pattern, gains, loses in steps:
                    flow[pattern][gains] += amount
                    if loses is not None:
                        flow[pattern][loses] -= amount
                spare[start] -= amount
                wanted[end] -= amount
    return flow


def _take_up_to(docs: DataFrame, amounts: DataFrame, seed: int) -> DataFrame:
    """Mark `extra` on seeded documents of each pattern whose words sum to about `amount`.

    Documents are ordered by a hash. Words per slot of that order are summed first, so the
    cut falls inside one slot; a second pass resolves that slot in the same way, and the
    document that best fits the rest is added. No pattern is sorted as a whole.
    """
    place = F.xxhash64("doc_id", F.lit(seed))
    docs = (docs.withColumn("slot", F.pmod(place, F.lit(SLOTS)).cast("int"))
            .withColumn("fine", F.pmod(F.shiftrightunsigned(place, 20), F.lit(SLOTS)).cast("int")))
    before = "sum(words) over (partition by pattern order by {0} rows between unbounded preceding and 1 preceding)"

    def cut_at(sums: DataFrame, column: str, amounts: DataFrame) -> DataFrame:
        """The last slot that begins before the amount is reached, and what is left for it."""
        begun = sums.withColumn("before", F.coalesce(F.expr(before.format(column)), F.lit(0)))
        return (begun.join(amounts, "pattern").where("before < amount").groupBy("pattern")
                .agg(F.max(column).alias(f"{column}_cut"), F.max("before").alias("before"),
                     F.first("amount").alias("amount"))
                .selectExpr("pattern", f"{column}_cut", "amount - before as amount"))

    sized = docs.where("size > 0")
    coarse = cut_at(sized.groupBy("pattern", "slot").agg(F.sum("size").alias("words")), "slot", amounts)
    inside = (sized.join(F.broadcast(coarse), "pattern").where("slot = slot_cut"))
    exact = cut_at(inside.groupBy("pattern", "fine").agg(F.sum("size").alias("words")), "fine",
                   coarse.select("pattern", "amount"))
    cuts = coarse.select("pattern", "slot_cut").join(exact, "pattern")
    ordered = docs.join(F.broadcast(cuts), "pattern", "left").withColumn(
        "early", F.expr("coalesce(slot < slot_cut or (slot = slot_cut and fine < fine_cut), false)"))
    # One more document closes the gap that is left, if any fits better than none.
    closing = (ordered.where("not early and size > 0 and abs(amount - size) < amount")
               .groupBy("pattern").agg(F.expr("min_by(doc_id, struct(abs(amount - size), doc_id))")
                                       .alias("closing_id")))
    return ordered.join(F.broadcast(closing), "pattern", "left").withColumn(
        "extra", F.expr("early or coalesce(doc_id = closing_id, false)"))


def mix_sources(docs: DataFrame, size: Column, sources: Column, share: float = 1.5,
                weights: tuple[float, ...] = (3, 1, 2), copies: int = 2, seed: int = 11) -> DataFrame:
    """Choose how often to take each document so that sources reach their target words.

    docs needs a unique doc_id; `size` is its number of words, `sources` an array of the
    sources it belongs to (null is a source of its own). Sources in code-point order, null
    last, get `weights` in turn and share `share` times all words; no source is asked for
    more than `copies` times what it has. Adds size, source_size, target (both of its first
    source), copies and taken (words taken, copies counted), replacing columns of those
    names; all others pass through. Documents without words, or with no source in the array, are
    taken no times. The same input gives the same result.

    Only one row per membership pattern reaches the driver.
    """
    added = ("size", "source_size", "target", "copies", "taken")
    kept = [c for c in docs.columns if c not in added]
    marks = F.array_sort(F.array_distinct(F.transform(
        sources, lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("~")))))  # "~" sorts last
    # The caller's columns travel in one struct, so that none meets a column of the same name here.
    rows = docs.select("doc_id", F.coalesce(size.cast("long"), F.lit(0)).alias("size"), marks.alias("pattern"),
                       F.struct(*kept).alias("row"))
    known = {tuple(r.pattern): r.words for r in rows.groupBy("pattern").agg(
        F.sum("size").alias("words")).collect() if r.pattern}
    names = sorted({s for p in known for s in p})
    sizes = [sum(n for p, n in known.items() if s in p) for s in names]
    turn = cycle(weights)
    targets = capped_targets(sizes, [next(turn) for _ in names], share * sum(known.values()), copies)
    flow = route_words(known, {s: round(t) for s, t in zip(names, targets, strict=True)}, copies)

    plan = []
    for pattern in sorted(known):
        full, rest = divmod(sum(flow[pattern].values()), max(1, known[pattern]))
        first = names.index(pattern[0])
        plan.append((list(pattern), sizes[first], float(targets[first]), full, rest))
    spark = docs.sparkSession
    plan = spark.createDataFrame(plan, "pattern array<string>, source_size long, target double, "
                                       "full long, amount long")
    marked = _take_up_to(rows, plan.where("amount > 0").select("pattern", "amount"), seed)
    return (marked.join(F.broadcast(plan.drop("amount")), "pattern", "left")
            .withColumn("copies", F.expr("if(size > 0, full + int(extra), 0)"))
            .withColumn("taken", F.expr("size * copies"))
            .select("row.*", *added))


WORD_COUNT = "size(regexp_extract_all(coalesce(text, ''), '[^\\\\x20\\\\x09-\\\\x0D]+', 0))"


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, its sources weighted 3, 1, 2 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = staged(docs.select("doc_id", "source", F.expr(WORD_COUNT).alias("n_words")), "sizes")
    mixed = mix_sources(sized, F.col("n_words"), F.array("source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
