"""Quality rules: robust multivariate outliers among the texts of one language and source.

Each text is described by a vector of transformed statistics.  For every language and
source the minimum covariance determinant method finds the location and scatter of the
three quarters of vectors that lie closest together: starting from the medians, it
repeatedly takes the nearest vectors and computes their mean and covariance anew.  Texts
far away by the resulting Mahalanobis distance are rejected.  Where a language and source
have too few texts for a fit of their own, the fit over the whole language judges them, or
else the one over all texts.  All of it is DataFrame work; what a step gathers is one row
per group and distance class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from horizoncast.llm.rows import documents, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WORD = r"[^ \t-\r]+"
CORE_SHARE = 0.75
STEPS = 6
STARTS = ["sum", "max"]
MIN_GROUP = 50
# Makes the core's covariance that of the whole group, were it normal with five variables.
CORE_SCALE = 1.41
# Far beyond the 46 that one in a hundred million normal vectors exceeds: the tails of clean texts are heavier.
MAX_DISTANCE = 60.0
# Variance below which a statistic counts as constant within a group.
LEAST_VARIANCE = 0.02


def _repeat_words(words: str) -> Column:
    """Words in three-word windows that occur twice or more, by 64-bit hashes of the windows."""
    hashes = F.expr(f"if(size({words}) < 3, cast(array() as array<bigint>), transform(sequence(0, size({words}) - 3), "
                    f"i -> xxhash64({words}[i], {words}[i + 1], {words}[i + 2])))")
    covered = """transform(array({h}), h -> if(size(array_distinct(h)) = size(h), 0L,
        transform(array(sort_array(transform(h, (x, i) -> struct(x, i)))), s ->
        transform(array(sort_array(transform(filter(s, (p, j) ->
            (j > 0 and s[greatest(j - 1, 0)].x = p.x) or (j < size(s) - 1 and s[least(j + 1, size(s) - 1)].x = p.x)), p -> p.i))), at ->
        aggregate(at, struct(0L as n, -3 as last), (a, i) -> struct(a.n + least(3, i - a.last) as n, i as last), a -> a.n))[0])[0]))[0]"""
    return F.expr(covered.format(h="_windows")), hashes


def text_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with counts of words, word characters, symbols, repeated lines and repeated words.

    Words end at ASCII white space.  A null text has no words.  A repeated line has a word
    and equals an earlier line.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    keep = [c for c in (keep or docs.columns) if c.lower() not in names]
    whole = F.coalesce(F.col(text), F.lit(""))
    repeated, windows = _repeat_words("_words")
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))
    first = docs.select(*keep, F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("_words"), lines.alias("_lines"),
                        (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"))
    return (first.select(*keep, F.size("_words").cast("long").alias("n_words"),
                         F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
                         (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                         windows.alias("_windows"))
            .withColumn("n_repeat_words", repeated).drop("_windows"))


def _vector() -> list[Column]:
    share = lambda count, of, least: F.log(F.col(count) / F.col(of) + least)
    return [F.log(F.col("n_words")), F.log(F.col("word_chars") / F.col("n_words")),
            share("n_symbols", "word_chars", 0.02), share("n_dup_lines", "n_words", 0.02),
            share("n_repeat_words", "n_words", 0.1)]


SIZE = 5
CELLS = [(i, j) for i in range(SIZE) for j in range(i + 1)]


def _factored(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Means and the Cholesky factor of the covariance from sums; ``spread`` is its log determinant."""
    out = moments.select(*keys, "n", *(F.col(f"s{i}").alias(f"s{i}") for i in range(SIZE)), *(f"s{i}{j}" for i, j in CELLS),
                         *((F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(SIZE)))
    for i, j in CELLS:
        value = F.col(f"s{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
        for k in range(j):
            value -= F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        value = F.sqrt(F.greatest(value, F.lit(0.0)) + LEAST_VARIANCE) if i == j else value / F.col(f"l{j}{j}")
        out = out.withColumn(f"l{i}{j}", value)
    spread = sum((F.log(F.col(f"l{i}{i}")) for i in range(1, SIZE)), F.log("l00"))
    return out.select(*keys, "n", *(f"m{i}" for i in range(SIZE)), *(f"l{i}{j}" for i, j in CELLS), spread.alias("spread"))


def _distance(rows: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance, solving against the Cholesky factor."""
    for i in range(SIZE):
        value = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            value -= F.col(f"l{i}{k}") * F.col(f"y{k}")
        rows = rows.withColumn(f"y{i}", value / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", sum((F.col(f"y{i}") ** 2 for i in range(1, SIZE)), F.col("y0") ** 2))


def _core(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Location and scatter of each group's ``CORE_SHARE`` of rows with the least distance.

    Distances are classed in steps of 2 percent, so that a group of any size is summed in
    parallel and its nearest rows are found from one row per class.
    """
    sums = [F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(SIZE)),
            *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in CELLS)]
    classes = rows.groupBy(*keys, F.floor(F.log(F.col("distance") + 1e-6) * 50).alias("class")).agg(*sums)
    group = Window.partitionBy(*keys)
    nearer = F.sum("n").over(group.orderBy("class")) - F.col("n")
    near = classes.withColumns({"nearer": nearer, "all": F.sum("n").over(group)}).where(F.col("nearer") < CORE_SHARE * F.col("all"))
    names = ["n", *(f"s{i}" for i in range(SIZE)), *(f"s{i}{j}" for i, j in CELLS)]
    return _factored(near.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in names)), keys)


def robust_distances(vectors: DataFrame, groups: list[str]) -> DataFrame:
    """Per group, the minimum covariance determinant fit of the columns x0 to x4.

    Two starts, by the sum and by the maximum of the standardised deviations from the
    medians, are refined side by side; the one with the smaller determinant stands.
    """
    middle = vectors.groupBy(*groups).agg(*(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(SIZE)))
    z = [F.abs(F.col(f"x{i}") - F.col(f"q{i}")[1]) / (F.col(f"q{i}")[2] - F.col(f"q{i}")[0] + 0.1) for i in range(SIZE)]
    starts = F.array(F.struct(F.lit("sum").alias("start"), sum((v * v for v in z[1:]), z[0] * z[0]).alias("distance")),
                     F.struct(F.lit("max").alias("start"), F.greatest(*z).alias("distance")))
    xs = [f"x{i}" for i in range(SIZE)]
    keys = [*groups, "start"]
    fit = stored(_core(vectors.join(middle, groups).select(*groups, *xs, F.inline(starts)), keys), "core")
    for _ in range(STEPS):
        fit = stored(_core(_distance(vectors.join(fit.drop("n"), groups)), keys), "core")
    best = Window.partitionBy(*groups).orderBy("spread", "start")
    return fit.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place", "start", "spread", "n")


def _fits_of_groups(vectors: DataFrame) -> DataFrame:
    """Per language and source: ``fits``, those its texts take part in, and ``judge``, the one that judges them.

    A fit stands for one source of a language, for a language, or for all texts.  The
    narrowest one with at least ``MIN_GROUP`` texts judges, or else the one over all texts.
    """
    sources = stored(vectors.groupBy("_language", "_source").agg(F.count("*").alias("n")), "groups")
    few, rare = F.col("n") < MIN_GROUP, F.col("n_language") < MIN_GROUP
    languages = sources.groupBy("_language").agg(F.sum("n").alias("n_language"), F.max(few).alias("any_few"))
    everything = languages.agg(F.sum("n_language").alias("n_all"), F.max(rare).alias("any_rare"))

    def fit(scope: str, language: Column, source: Column, size: str) -> Column:
        return F.struct(F.lit(scope).alias("scope"), language.alias("of_language"), source.alias("of_source"), F.col(size).alias("size"))
    own = fit("source", F.col("_language"), F.col("_source"), "n")
    wider = fit("language", F.col("_language"), F.lit(""), "n_language")
    widest = fit("all", F.lit(""), F.lit(""), "n_all")
    fits = F.array(F.when(~few, own), F.when(F.col("any_few") & ~rare, wider), F.when(F.col("any_rare"), widest))
    return stored(sources.join(languages, "_language").crossJoin(everything).select(
        "_language", "_source", F.array_compact(fits).alias("fits"), F.when(~few, own).when(~rare, wider).otherwise(widest).alias("judge")), "groups")


def judge_quality(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with text statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows.  Such
    texts are not kept, have no distance and take no part in a fit.  Rows without language
    or source form groups of their own.  Every other text has a distance, by the narrowest
    fit with enough texts.
    """
    keep = keep or docs.columns
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    inner = docs.select(F.struct(*keep).alias("_row"), F.coalesce(F.col(language), F.lit("")).alias("_language"),
                        F.coalesce(F.col(source), F.lit("")).alias("_source"), F.col(text).alias("_text"))
    rows = text_statistics(inner, "_text", ["_row", "_language", "_source"]).withColumn("base_failed", failed)
    rows = stored(rows.select("*", *(F.when(~F.col("base_failed"), x).alias(f"x{i}") for i, x in enumerate(_vector()))), "statistics")
    groups = ["_language", "_source"]
    vectors = rows.where("not base_failed").select(*groups, *(f"x{i}" for i in range(SIZE)))
    plan = _fits_of_groups(vectors)
    scope = ["scope", "of_language", "of_source"]
    fits = robust_distances(vectors.join(plan, groups).select(F.inline("fits"), *(f"x{i}" for i in range(SIZE))).drop("size"), scope)
    judges = stored(plan.select(*groups, "judge.*").join(fits, scope).drop(*scope), "fits")
    judged = _distance(rows.join(judges, groups, "left")).withColumn("distance", F.col("distance") / CORE_SCALE)
    # Few texts tell little about the spread of others: there distances count as under Student's t distribution.
    small = F.col("size") * F.log1p(F.col("distance") / F.col("size"))
    judged = judged.withColumn("distance", F.when(F.col("size") < MIN_GROUP, small).otherwise(F.col("distance")))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance"]
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    carried = [F.col("_row")[c].alias(c) for c in keep if c.lower() not in [*added, "kept"]]
    return judged.select(*carried, *added, kept.alias("kept"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return judge_quality(documents(spark, source, "doc_id", "text", "lang", "source"), keep=["doc_id"])
