"""Result text and class names for scored rows.

Probabilities are written with ``format_number``, which rounds the double's exact
binary value half-to-even: 0.125 gives 0.12 and 0.615 gives 0.61.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from clinscore.schema import BOARD_NAMES, CLASS_NAMES


def class_name(prediction: str | Column = "prediction", names=CLASS_NAMES) -> Column:
    """names[1] when the prediction is 1, otherwise names[0]."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(p == 1, F.lit(names[1])).otherwise(F.lit(names[0]))


def confidence(prediction: str | Column = "prediction", p_positive: str | Column = "p_positive") -> Column:
    """Probability of the predicted class."""
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    p = F.col(p_positive) if isinstance(p_positive, str) else p_positive
    return F.when(pred == 1, p).otherwise(F.lit(1.0) - p)


def fixed(x: str | Column, decimals: int) -> Column:
    """x with exactly ``decimals`` decimals (no grouping separators for values below 1000)."""
    v = F.col(x) if isinstance(x, str) else x
    return F.format_number(v, decimals)


def console_line(prediction="prediction", conf="confidence", names=CLASS_NAMES, decimals: int = 4) -> Column:
    """'Prediction: V, Probability: P' as the headless consumer prints it."""
    return F.concat(
        F.lit("Prediction: "), class_name(prediction, names), F.lit(", Probability: "), fixed(conf, decimals)
    )


def page_text(prediction="prediction", p_positive="p_positive", names=BOARD_NAMES, decimals: int = 2) -> Column:
    """'<name> predicted (Probability: P)' as the live page shows it, P the class-1 probability."""
    return F.concat(
        class_name(prediction, names), F.lit(" predicted (Probability: "), fixed(p_positive, decimals), F.lit(")")
    )
