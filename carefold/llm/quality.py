"""Quality rules: fixed minimum rules, then robust multivariate outliers per language and source.

Each text becomes a vector of transformed statistics.  For every language and
source, a minimum-covariance-determinant estimate (the mean and covariance of
the ``core`` share of documents whose covariance has the smallest determinant)
describes ordinary documents; a document far from it in Mahalanobis distance
is rejected.  Junk therefore cannot pull the estimate towards itself.

Everything is DataFrame expressions.  All estimates are means, sums and
quantile summaries that combine before the shuffle, so a source that holds a
third of all documents costs no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.llm.columns import put_back, set_aside
from carefold.plans.common import write_table
from carefold.sources.tables import read_table

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

#: The vector's dimensions, and for each the smallest standard deviation that an estimate may have.  Many sources
#: hold no symbols or repeats at all; without a floor a single one would make a document an outlier.
DIMENSIONS = {"v_word_length": 0.08, "v_symbols": 0.04, "v_repeats": 0.16, "v_lines": 0.15, "v_capitals": 0.05}
V = list(DIMENSIONS)
#: The columns that the verdict reads.
STATISTICS = ["lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals",
              "base_failed"]


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``REPEAT_WINDOW`` words that occurs at least twice in ``words``."""
    window = REPEAT_WINDOW

    def joined(h: Column, width: int) -> Column:
        return let(h, lambda a: F.transform(a, lambda x, i: F.xxhash64(x, F.get(a, i + width))))

    def hashes(w: Column) -> Column:
        # Each pass joins neighbouring hashes, so that they stand for 2, 4 and at last 8 words.
        h, width = F.transform(w, lambda x: F.xxhash64(x)), 1
        while width < window:
            h, width = joined(h, width), 2 * width
        return F.slice(h, 1, F.size(w) - (window - 1))

    def starts(h: Column) -> Column:
        # Hash and position share one long, which sorts much faster than a struct; the whole hashes decide.
        position = lambda x: x.bitwiseAND((1 << 22) - 1).cast("int")
        same = lambda x, y: F.coalesce(F.get(h, position(x)) == F.get(h, position(y)), F.lit(False))
        ordered = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(-1 << 22).bitwiseOR(i.cast("long"))))
        packed = let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))), position)))
        # More positions than the long has room for.
        equal = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        wide = let(pairs, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: equal(x, F.get(s, i - 1)) | equal(x, F.get(s, i + 1))), lambda x: x["i"])))
        return F.when(F.size(h) > 1 << 22, wide).otherwise(packed)

    def covered(first: Column) -> Column:
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(first, zero, lambda a, p: F.struct(
            (p + window).alias("end"), (a["n"] + F.least(F.lit(window), p + window - a["end"])).alias("n")), lambda a: a["n"])

    return let(words, lambda w: F.when(F.size(w) < window, 0).otherwise(let(hashes(w), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(starts(h)))))).cast("long")


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of the whole text (a null text has no words), and ``base_failed``; columns of these names are replaced."""
    t = F.coalesce(F.col(text), F.lit(""))
    removed = lambda chars: (F.length(t) - F.length(F.translate(t, chars, ""))).cast("long")
    words = F.filter(F.split(t, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    out = docs.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": (F.length(t) - removed(" \t\n\x0b\f\r")).cast("long"),
        "n_symbols": removed(SYMBOLS),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
        "n_capitals": F.length(F.regexp_replace(t, r"[^\p{Lu}!]+", "")).cast("long"),
    })
    return out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def vector() -> dict[str, Column]:
    """The statistics as shares, with transformations that bring them closer to a normal distribution."""
    share = lambda a, b: F.sqrt(F.col(a) / F.greatest(F.col(b), F.lit(1)))
    return {"v_word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
            "v_symbols": share("n_symbols", "word_chars"), "v_repeats": share("n_repeat_words", "n_words"),
            "v_lines": share("n_dup_lines", "n_lines"), "v_capitals": share("n_capitals", "word_chars")}


def with_groups(spark: SparkSession, docs: DataFrame, least: int) -> DataFrame:
    """Add ``group``, whose estimate judges a row, and ``fits``, the groups whose estimates the row's vector enters.

    A group is a language and source of which at least ``least`` rows pass the
    minimum rules, else the whole language if it has as many, else all documents.
    """
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("null"))
    docs = docs.withColumns({"__l": name("lang"), "__s": name("source")})
    sizes = write_table(spark, docs.groupBy("__l", "__s").agg(F.count_if(~F.col("base_failed")).alias("n")), "quality-sizes")
    languages = sizes.groupBy("__l").agg(F.sum("n").alias("of_language"), F.min("n").alias("fewest"))
    short = languages.agg((F.min("of_language") < least).alias("any_short"))
    own, language, everything = F.struct("__l", "__s"), F.struct("__l", F.lit("all").alias("__s")), F.struct(
        F.lit("all").alias("__l"), F.lit("all").alias("__s"))
    enough, many = F.col("n") >= least, F.col("of_language") >= least
    groups = sizes.join(languages, "__l").crossJoin(F.broadcast(short)).select(
        "__l", "__s", F.when(enough, own).when(many, language).otherwise(everything).alias("group"),
        F.array_compact(F.array(F.when(enough, own), F.when(many & (F.col("fewest") < least), language),
                                F.when(F.col("any_short"), everything))).alias("fits"))
    return docs.join(write_table(spark, groups, "quality-groups"), ["__l", "__s"], "left").drop("__l", "__s")


def moments(weight: Column | None = None) -> list[Column]:
    """Aggregates: number of rows, means and covariances of the vector over the rows where ``weight`` holds."""
    x = {v: F.when(weight, F.col(v)) if weight is not None else F.col(v) for v in V}
    return [F.count(x[V[0]]).alias("n"), *[F.avg(x[v]).alias(f"m_{v}") for v in V],
            *[F.covar_pop(x[a], x[b]).alias(f"c_{i}_{j}") for i, a in enumerate(V) for j, b in enumerate(V[:i + 1])]]


def with_precision(estimates: DataFrame) -> DataFrame:
    """Replace each covariance by its inverse ``p_i_j``, after adding the floors, and add ``logdet``.

    Sweeps one dimension after the other, each sweep one projection.
    """
    at = lambda i, j: F.col(f"c_{max(i, j)}_{min(i, j)}")
    pairs = [(i, j) for i in range(len(V)) for j in range(i + 1)]
    estimates = estimates.withColumns({f"c_{i}_{i}": at(i, i) + DIMENSIONS[v] ** 2 for i, v in enumerate(V)} | {
        "logdet": F.lit(0.0)})
    for k in range(len(V)):
        def swept(i: int, j: int) -> Column:
            if i == k and j == k:
                return -1 / at(k, k)
            return at(i, j) / at(k, k) if k in (i, j) else at(i, j) - at(i, k) * at(k, j) / at(k, k)
        estimates = estimates.withColumns({f"c_{i}_{j}": swept(i, j) for i, j in pairs} | {
            "logdet": F.col("logdet") + F.log(at(k, k))})
    return estimates.withColumns({f"p_{i}_{j}": -at(i, j) for i, j in pairs}).drop(*[f"c_{i}_{j}" for i, j in pairs])


def distance() -> Column:
    """The squared Mahalanobis distance of a row that carries its vector and its group's estimate."""
    x = [F.col(v) - F.col(f"m_{v}") for v in V]
    return sum((1 if i == j else 2) * F.col(f"p_{i}_{j}") * x[i] * x[j] for i in range(len(V)) for j in range(i + 1))


def robust_estimates(spark: SparkSession, vectors: DataFrame, core: float = 0.75, steps: int = 4) -> DataFrame:
    """One estimate for each ``group`` of ``vectors``: the smaller determinant of two starts after ``steps`` concentrations.

    A concentration step keeps the ``core`` share of a group's rows nearest to
    the last estimate and estimates anew; it never enlarges the determinant.
    Both starts rank rows by their scaled distance from the medians, one by the
    sum over the dimensions and one by the largest.
    """
    medians = vectors.groupBy("group").agg(*[F.percentile_approx(v, 0.5, 1000).alias(f"m_{v}") for v in V])
    spread = vectors.join(medians, "group").groupBy("group").agg(
        *[F.first(f"m_{v}").alias(f"m_{v}") for v in V],
        *[(1.5 * F.percentile_approx(F.abs(F.col(v) - F.col(f"m_{v}")), 0.5, 1000) + DIMENSIONS[v]).alias(f"s_{v}") for v in V])
    scaled = [((F.col(v) - F.col(f"m_{v}")) / F.col(f"s_{v}")) ** 2 for v in V]
    ranked = vectors.join(write_table(spark, spread, "quality-medians"), "group").select(
        "group", *V, F.explode(F.array(F.struct(F.lit(0).alias("start"), sum(scaled).alias("distance")),
                                       F.struct(F.lit(1).alias("start"), F.greatest(*scaled).alias("distance")))).alias("s")
    ).select("group", *V, "s.*")
    for _ in range(steps + 1):
        nearest = ranked.groupBy("group", "start").agg(F.percentile_approx("distance", core, 1000).alias("__most"))
        estimates = ranked.join(nearest, ["group", "start"]).where(F.col("distance") <= F.col("__most")).groupBy(
            "group", "start").agg(*moments())
        estimates = write_table(spark, with_precision(estimates), "quality-estimates")
        ranked = vectors.join(estimates, "group").select("group", "start", *V, distance().alias("distance"))
    return estimates.groupBy("group").agg(F.min_by(F.struct(*[c for c in estimates.columns if c != "group"]),
                                                   F.struct("logdet", "start")).alias("e")).select("group", "e.*")


def with_verdict(spark: SparkSession, docs: DataFrame, least: int = 50, furthest: float = 45.0) -> DataFrame:
    """Add ``distance`` and ``kept`` to documents that carry their text statistics.

    ``docs`` also needs ``lang`` and ``source``; nulls there count as a value of
    their own.  The rows are written once, so the statistics are computed once.  Estimates come from the documents that pass the
    minimum rules.  ``kept`` is false for a failed minimum rule or a squared
    distance above ``furthest``; the statistics have longer tails than a normal
    distribution, so that bound lies well above its usual quantiles.  Sources and
    languages with fewer than ``least`` such documents are judged by the estimate
    of the whole language or of all documents, so every row has a distance
    unless no document passes the minimum rules.  Other columns stay as they are,
    whatever their names; columns ``distance`` and ``kept`` are replaced.
    """
    rows = set_aside(docs, STATISTICS).withColumns(vector())
    own = with_groups(spark, write_table(spark, rows, "quality-statistics"), least)
    fit = write_table(spark, own.where(~F.col("base_failed")).select(F.explode("fits").alias("group"), *V), "quality-vectors")
    estimates = robust_estimates(spark, fit).drop("n", "start", "logdet")
    out = own.join(estimates, "group", "left").withColumn("distance", distance())
    own_columns = [c for c, name in zip(put_back(docs.columns, STATISTICS), docs.columns) if name not in ("distance", "kept")]
    return out.select(*own_columns, "distance", (
        ~F.col("base_failed") & F.coalesce(F.col("distance") <= furthest, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text", "lang", "source"])
    return with_verdict(spark, with_text_statistics(docs).drop("text")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                            "base_failed", "kept", "distance")
