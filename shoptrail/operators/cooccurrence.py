"""Exact top-k item co-occurrence for baskets of any size.

A basket of n items has n * n pairs, so pairs are only counted directly in narrow baskets. Wide
baskets, such as the full view history of a kiosk or crawler, are handled through cohorts: items
that appear in exactly the same wide baskets. Those baskets add the same count to every item pair
from two given cohorts, so they are counted per cohort pair, and only a cohort's top few members can
reach an item's top k on that count alone. A single huge basket is one cohort and has linear cost.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import top_k
from shoptrail.sources.scratch import staged

# A basket with more distinct items than this is wide, regardless of the size of other baskets.
MAX_NARROW_BASKET_SIZE = 64

# Sort keys over the columns `shared` and `partner_baskets`, best partner first. A higher `shared`
# must never rank a partner lower.
Ranking = Callable[[], list[Column]]


def by_count() -> list[Column]:
    """Return sort keys for descending co-occurrence count."""
    return [F.desc("shared")]


def by_cosine() -> list[Column]:
    """Return sort keys for descending cosine similarity, squared so equal values tie exactly."""
    shared_squared = "CAST(shared AS DECIMAL(18, 0)) * CAST(shared AS DECIMAL(18, 0))"
    return [
        F.expr(f"{shared_squared} div partner_baskets").desc(),
        F.expr(
            f"CAST({shared_squared} % partner_baskets AS DOUBLE) / partner_baskets"
        ).desc(),
    ]


def top_cooccurring_items(
    basket_items: DataFrame,
    k: int,
    ranking: Ranking,
    limit: int = MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Find each item's top `k` co-occurring items from distinct, staged (`basket`, `item`) rows.

    Returns `item`, `position`, `partner`, their co-occurrence count as `shared`, and their basket
    counts as `item_baskets` and `partner_baskets`. Ties are broken by ascending `partner`.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("width"))
    sized_df = skew_safe_join(
        basket_items, staged(basket_sizes.filter(F.col("width") > limit)), ["basket"]
    )
    is_wide = F.col("width").isNotNull()
    items = staged(_summarize_items(sized_df, is_wide))
    overlaps = staged(_count_cohort_overlaps(sized_df.filter(is_wide), items, limit))
    partners = items.toDF("partner", "partner_baskets", "partner_cohort")
    order = [*ranking(), "partner"]

    pairs = _count_narrow_pairs(sized_df.filter(~is_wide))
    pairs = skew_safe_join(
        skew_safe_join(pairs, items, ["item"]), partners, ["partner"]
    )
    narrow_candidates = skew_safe_join(
        pairs, overlaps, ["cohort", "partner_cohort"]
    ).withColumn("shared", F.col("narrow") + F.coalesce("shared", F.lit(0)))

    # Keep k + 1 because an item may appear among its own top partners.
    members = partners.dropna(subset="partner_cohort").withColumn("shared", F.lit(1))
    top_members = top_k(members, ["partner_cohort"], order, k + 1).select(
        *partners.columns
    )
    top_per_cohort = top_k(
        skew_safe_join(overlaps, top_members, ["partner_cohort"], "inner"),
        ["cohort"],
        order,
        k + 1,
    )
    wide_candidates = skew_safe_join(items, top_per_cohort, ["cohort"], "inner")

    pair_cols = ["item", "partner", "item_baskets", "partner_baskets"]
    candidates = (
        narrow_candidates.select(*pair_cols, "shared")
        .union(wide_candidates.select(*pair_cols, "shared").filter("item != partner"))
        .groupBy(*pair_cols)
        .agg(F.max("shared").alias("shared"))
    )
    return top_k(candidates, ["item"], order, k)


def cosine_similarity() -> Column:
    """Return the cosine similarity for a row of `top_cooccurring_items`."""
    return F.col("shared") / F.sqrt(
        F.col("item_baskets").cast("double") * F.col("partner_baskets")
    )


def _summarize_items(basket_items: DataFrame, is_wide: Column) -> DataFrame:
    """Compute each item's basket count and its cohort, a 128-bit hash of its wide baskets."""
    hashes = [
        F.bit_xor(F.when(is_wide, F.xxhash64(F.lit(seed), "basket"))) for seed in (1, 2)
    ]
    return basket_items.groupBy("item").agg(
        F.count("*").alias("item_baskets"),
        F.concat(F.hex(hashes[0]), F.lit("-"), F.hex(hashes[1])).alias("cohort"),
    )


def _count_narrow_pairs(basket_items: DataFrame) -> DataFrame:
    """Count item pairs, exploding identical baskets only once and aggregating pairs map-side."""
    return (
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter("size(items) > 1")
        .groupBy("items")
        .count()
        .withColumn("item", F.explode("items"))
        .withColumn("partner", F.explode(F.array_remove("items", F.col("item"))))
        .groupBy("item", "partner")
        .agg(F.sum("count").alias("narrow"))
    )


def _count_cohort_overlaps(
    wide_df: DataFrame, items: DataFrame, items_per_salt: int
) -> DataFrame:
    """Count shared wide baskets per cohort pair, salting the join to split baskets across tasks."""
    basket_cohorts = (
        skew_safe_join(wide_df, items, ["item"], "inner")
        .select("basket", "width", "cohort")
        .distinct()
    )
    num_salts = F.ceil(F.col("width") / items_per_salt)
    salted_df = basket_cohorts.select(
        "basket", F.pmod(F.xxhash64("cohort"), num_salts).alias("strip"), "cohort"
    )
    replicated_df = basket_cohorts.select(
        "basket",
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("strip"),
        F.col("cohort").alias("partner_cohort"),
    )
    return (
        salted_df.join(replicated_df, ["basket", "strip"])
        .groupBy("cohort", "partner_cohort")
        .agg(F.count("*").alias("shared"))
    )
