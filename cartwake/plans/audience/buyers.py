"""Recency, frequency and monetary (RFM) scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.operators.percentiles import percentile, ranked_values
from cartwake.schemas import TOTAL_MONEY
from cartwake.scratch import materialize

_QUINTILE_PERCENTILES = (20, 40, 60, 80)


def value_scores(events: DataFrame) -> DataFrame:
    """Assign each buyer RFM scores from 1 to 5 by quintile. Tied values get the same score.

    To avoid ranking individual buyers, four exact quintile boundaries are computed per measure.
    The score is 1 plus the number of boundaries that the buyer's value exceeds.
    """
    buyers = materialize(
        events.filter(E.is_event_type(E.PURCHASE))
        .groupBy("user_id")
        .agg(
            F.max("event_ts").alias("last_purchase"),
            F.count("*").alias("purchases"),
            E.sum_money("amount").alias("revenue"),
        )
    )
    score_inputs = {
        "recency_score": F.unix_micros("last_purchase").cast(TOTAL_MONEY),
        "frequency_score": F.col("purchases").cast(TOTAL_MONEY),
        "monetary_score": F.col("revenue"),
    }
    values = buyers.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "score", "value"
    )
    quintiles = F.array(*map(percentile, _QUINTILE_PERCENTILES))
    boundaries = dict(
        ranked_values(values, ["score"]).groupBy("score").agg(quintiles).collect()
    )
    return buyers.withColumns(
        {
            score: sum(
                ((value > edge).cast("int") for edge in boundaries.get(score, ())),
                F.lit(1),
            )
            for score, value in score_inputs.items()
        }
    )
