"""Model each store-product pair's sales count as a store factor times a product factor.

Uses iterative proportional fitting (IPF): store and product factors are alternately scaled to match
their marginal totals. Both sets of factors stay in DataFrames.

Standard IPF converges slowly when one pair dominates both its store and its product, because the
alternating updates largely cancel out. Each product's step is therefore over-relaxed by the share
that the next store update will cancel, which is a Newton step for that product alone. The
over-relaxation decays when a product overshoots, approaching standard IPF, which always converges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.events import is_sale
from stocktide.operators.figures import union_tables
from stocktide.operators.lookups import join_lookup, prepare_lookup
from stocktide.schemas import PAIR_KEYS
from stocktide.session import checkpoint_reliably

# A total has converged when its error is below 0.1% or below half a sale. The loop uses a slightly
# tighter tolerance so that the result still holds under a different summation order.
_NOT_CONVERGED = "abs(expected - observed) >= 0.999 * greatest(0.001 * observed, 0.5)"

_INITIAL_OVERRELAXATION = 0.99
_OVERRELAXATION_DECAY = 0.9


def fit_factors(clean_events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return observed and expected sales per baseline pair, fitted to store and product totals."""
    sales = (
        clean_events.filter(is_sale())
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("observed_sales"))
    )
    pairs = checkpoint_reliably(
        baseline.select(*PAIR_KEYS).join(sales, PAIR_KEYS, "left").fillna(0)
    )
    products = checkpoint_reliably(
        pairs.groupBy("product_id")
        .agg(F.avg("observed_sales").alias("product_factor"))
        .withColumns(
            {"stretch": F.lit(_INITIAL_OVERRELAXATION), "last_step": F.lit(0.0)}
        )
    )
    join_products = prepare_lookup(pairs, products, ["product_id"])
    stores = _solve_store_factors(join_products(products))
    join_stores = prepare_lookup(pairs, stores, ["store_id"])
    while True:
        totals = checkpoint_reliably(
            _aggregate_product_totals(join_stores(stores), products)
        )
        if totals.filter(_NOT_CONVERGED).isEmpty():
            break
        products = _update_product_factors(totals)
        stores = _solve_store_factors(join_products(products))
    return (
        join_lookup(
            join_products(products),
            checkpoint_reliably(stores),
            ["store_id"],
            census=pairs,
        )
        .select(*pairs.columns, "store_factor", "product_factor")
        .withColumn("expected_sales", F.expr("store_factor * product_factor"))
    )


def _solve_store_factors(pairs_with_products: DataFrame) -> DataFrame:
    """Compute the store factors that reproduce every store's total exactly."""
    factor = F.expr("zeroifnull(try_divide(sum(observed_sales), sum(product_factor)))")
    return pairs_with_products.groupBy("store_id").agg(
        factor.alias("store_factor"), F.sum("observed_sales").alias("store_sales")
    )


def _aggregate_product_totals(
    pairs_with_stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each product's observed and expected sales and average ``share`` of store sales."""
    return (
        union_tables(pairs_with_stores, products)
        .groupBy("product_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("product_factor", "stretch", "last_step")
            ),
            F.sum("observed_sales").alias("observed"),
            F.sum("store_factor").alias("reach"),
            F.expr("sum(try_divide(store_factor * store_factor, store_sales))").alias(
                "weight"
            ),
        )
        .selectExpr(
            "*",
            "product_factor * reach AS expected",
            "try_divide(product_factor * weight, reach) AS share",
        )
    )


def _update_product_factors(totals: DataFrame) -> DataFrame:
    """Compute the next product factors, capping the over-relaxation effect at a factor of e."""
    overrelaxation = (
        f"if(step * last_step < 0, {_OVERRELAXATION_DECAY} * stretch, stretch)"
    )
    extra_step = "greatest(-1, least(1, step / (1 - stretch * share) - step))"
    return (
        totals.withColumn("step", F.expr("ln(try_divide(observed, expected))"))
        .withColumn("stretch", F.expr(overrelaxation))
        .selectExpr(
            "product_id",
            f"zeroifnull(product_factor * exp(step + {extra_step})) AS product_factor",
            "stretch",
            "step AS last_step",
        )
    )
