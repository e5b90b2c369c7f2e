"""Label encoding for the three sentiment classes, and predictions and losses computed from logits."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each class's label is its index in these tuples.
SENTIMENTS = ("Negative", "Neutral", "Positive")
CLEANED_SENTIMENTS = ("negative", "neutral", "positive")
LABELS = (0, 1, 2)


def sentiment_to_label(
    sentiment_col: str, class_names: Sequence[str] = SENTIMENTS
) -> Column:
    """Encode a sentiment as its index in ``class_names``, or null if there is no exact match."""
    position = F.array_position(F.lit(list(class_names)), F.col(sentiment_col))
    return F.when(position > 0, position - 1).cast("int")


def label_to_sentiment(
    label: Column | str, class_names: Sequence[str] = SENTIMENTS
) -> Column:
    return F.get(F.lit(list(class_names)), label)


def _score_exprs(scores_col: str) -> list[str]:
    return [f"`{scores_col}`[{label}]" for label in LABELS]


def _max_score_expr(scores_col: str) -> str:
    return f"greatest({', '.join(_score_exprs(scores_col))})"


def _shifted_exponentials(logits: str) -> list[str]:
    """Build SQL for each logit's exponential, subtracting the maximum first to avoid overflow."""
    return [
        f"exp({logit} - {_max_score_expr(logits)})" for logit in _score_exprs(logits)
    ]


def predicted_label(scores_col: str = "logits") -> Column:
    """Return the argmax (lowest index on ties), or null unless there are exactly three scores, all finite."""
    all_finite = " AND ".join(
        f"abs({score}) < double('inf')" for score in _score_exprs(scores_col)
    )
    return F.expr(
        f"""IF(IF(size(`{scores_col}`) = {len(LABELS)}, {all_finite}, false),
               int(array_position(`{scores_col}`, {_max_score_expr(scores_col)})) - 1, NULL)"""
    )


def softmax(logits: str = "logits") -> Column:
    terms = _shifted_exponentials(logits)
    sum_exp = " + ".join(terms)
    return F.array(*(F.expr(f"{term} / ({sum_exp})") for term in terms))


def cross_entropy(logits: str = "logits", label_col: str = "label") -> Column:
    """Return the negative log probability of the true class."""
    sum_exp = " + ".join(_shifted_exponentials(logits))
    return F.expr(
        f"{_max_score_expr(logits)} - `{logits}`[`{label_col}`] + ln({sum_exp})"
    )


def focal_loss(ce_loss: Column, alpha: float = 1.0, gamma: float = 2.0) -> Column:
    """Compute focal loss from cross-entropy, down-weighting well-classified rows."""
    return alpha * F.pow(-F.expm1(-ce_loss), gamma) * ce_loss


def focal_loss_of_probability(
    p: Column, alpha: float = 1.0, gamma: float = 2.0
) -> Column:
    """Compute focal loss from the true-class probability, adding an epsilon to avoid log(0)."""
    return -alpha * F.pow(1 - p, gamma) * F.log(p + 1e-9)
