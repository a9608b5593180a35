"""Match each resent delivery to the earlier delivery it corrects and report the differences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import SALE_VALUES
from tallyhouse.functions.conversion import try_cast_text
from tallyhouse.operators.keyed import lookup_join, join_materialised_lookup
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.storage.scratch import materialize


def resent_deliveries(raw: DataFrame) -> DataFrame:
    """Compare each delivery with the earlier one, if any, that shares the most sale ids. Ties go to the latest.

    A row counts as same if the earlier delivery has its id with identical raw values, changed if it has the id only
    with different values, and otherwise unmatched. ``missing_ids`` counts that delivery's ids that were not resent.
    """
    sale_id = try_cast_text(F.col("sale_id"), "bigint").alias("sale_id")
    raw_values = F.array(*SALE_VALUES).alias("texts")
    versions = materialize(
        raw.groupBy("delivery_id", sale_id, raw_values).agg(
            F.count("*").alias("rows"), F.min("row_id").alias("arrival")
        )
    )
    deliveries = materialize(
        versions.groupBy("delivery_id").agg(
            F.min("arrival").alias("arrival"), F.count_distinct("sale_id").alias("ids")
        )
    )
    sale_arrivals = join_materialised_lookup(
        versions.select("delivery_id", "sale_id").dropna(), deliveries, "delivery_id"
    )
    delivery_pairs = (
        _best_overlaps(
            materialize(sale_arrivals.select("sale_id", "arrival").distinct())
        )
        .join(deliveries.drop("ids"), "arrival")
        .join(
            deliveries.toDF("corrects_delivery_id", "earlier", "earlier_ids"), "earlier"
        )
    )

    join_keys = ["corrects_delivery_id", "sale_id"]
    originals = versions.select(
        F.col("delivery_id").alias(join_keys[0]),
        "sale_id",
        "texts",
        F.lit(True).alias("same"),
    )
    compared = join_materialised_lookup(
        lookup_join(versions, delivery_pairs, "delivery_id"),
        originals,
        [*join_keys, "texts"],
        "left",
    )
    compared = lookup_join(
        compared,
        originals.select(*join_keys, F.lit(True).alias("known")).distinct(),
        join_keys,
        "left",
    )
    match_conditions = {
        "same_rows": "same",
        "changed_rows": "known AND NOT same",
        "unmatched_rows": "NOT known",
    }
    return (
        compared.fillna(False, ["same", "known"])
        .groupBy("delivery_id", "corrects_delivery_id", "shared_ids")
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                F.expr(f"sum(if({condition}, rows, 0))").alias(name)
                for name, condition in match_conditions.items()
            ),
            (F.max("earlier_ids") - F.col("shared_ids")).alias("missing_ids"),
        )
    )


def _best_overlaps(sale_arrivals: DataFrame) -> DataFrame:
    """Return ``(arrival, earlier, shared_ids)`` for each delivery's largest overlap with an earlier one.

    The input is distinct ``(sale_id, arrival)`` pairs, where ``arrival`` identifies a delivery.

    A self-join on sale id would be quadratic for hot keys. Instead, each id first votes for the previous delivery
    that contained it. Another candidate can beat the top-voted one only if it contains one of a few of the rarest
    ids (prefix filtering), so only those ids are looked up in all earlier deliveries. A plain resend needs none.
    """
    numbered = materialize(
        with_running_totals(sale_arrivals, ["arrival"], ["sale_id"], place=F.lit(1))
    )
    occurrences = numbered.toDF("sale_id", "earlier", "earlier_place")
    resent_ids = numbered.filter("place > 1")

    def select_best_match(overlaps: DataFrame) -> DataFrame:
        overlap_counts = overlaps.groupBy("arrival", "earlier").agg(
            F.count("*").alias("shared_ids")
        )
        best_match = F.max(F.struct("shared_ids", "earlier")).alias("winner")
        per_delivery = overlap_counts.groupBy("arrival").agg(
            best_match, F.sum("shared_ids").alias("votes")
        )
        return per_delivery.selectExpr(
            "arrival", "winner.*", "votes - winner.shared_ids AS other_votes"
        )

    def find_earlier_deliveries(ids: DataFrame, position_expr: str) -> DataFrame:
        lookup_keys = ids.selectExpr(
            "arrival", "sale_id", f"{position_expr} AS earlier_place"
        )
        return join_materialised_lookup(
            lookup_keys, occurrences, ["sale_id", "earlier_place"]
        ).select("arrival", "earlier")

    initial_matches = materialize(
        select_best_match(find_earlier_deliveries(resent_ids, "place - 1"))
    )
    # To beat the initial match, an earlier candidate needs more shared ids than that match has votes.
    # A later candidate only needs as many, but they must all be ids that voted for other deliveries.
    probe_counts = initial_matches.selectExpr(
        "arrival", "other_votes + int(shared_ids BETWEEN 2 AND other_votes) AS probes"
    )
    by_rarity = with_running_totals(
        resent_ids, ["place", "sale_id"], ["arrival"], rarity=F.lit(1)
    )
    ranked = materialize(lookup_join(by_rarity, probe_counts, "arrival"))

    probed_overlaps = materialize(
        find_earlier_deliveries(
            ranked.filter("rarity <= probes"), "explode(sequence(1L, place - 1))"
        )
    )
    candidates = probed_overlaps.union(
        initial_matches.select("arrival", "earlier")
    ).distinct()
    unprobed = lookup_join(ranked.filter("rarity > probes"), candidates, "arrival")
    remaining_overlaps = join_materialised_lookup(
        unprobed, occurrences, ["sale_id", "earlier"]
    )
    return select_best_match(
        probed_overlaps.union(remaining_overlaps.select("arrival", "earlier"))
    ).drop("other_votes")
