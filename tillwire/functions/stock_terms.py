"""Built-in sentiment lexicons for market news."""

# Keywords that count towards a label. They are matched as substrings, even inside a longer word.
POSITIVE_TERMS = (
    "buy, bullish, bull, rise, increase, gain, surge, growth, strong, excellent, outperform, "
    "upgrade, target price up, revenue growth, profit, earnings beat, positive, recommend buy, "
    "uptrend, momentum, rally, breakout, support level, beat expectations, record earnings, "
    "higher, soar, jump, climb"
).split(", ")
NEGATIVE_TERMS = (
    "sell, bearish, bear, fall, decrease, decline, drop, loss, weak, poor, underperform, "
    "downgrade, target price down, revenue decline, losses, earnings miss, negative, "
    "recommend sell, downtrend, resistance, crash, correction, avoid, miss expectations, "
    "disappointing, lower, plunge, tumble, sink"
).split(", ")
NEUTRAL_TERMS = (
    "hold, neutral, wait, uncertain, mixed, sideways, range, consolidation, watch, monitor, "
    "cautious, moderate, steady, stable, maintain"
).split(", ")

# Strong positive or negative signals that mark a label as high confidence.
STRONG_TERMS = (
    "strong buy, excellent, surge, bullish, target price up, beat expectations, record earnings, "
    "strong sell, avoid, crash, bearish, target price down, miss expectations, disappointing"
).split(", ")

# Words that can be inserted into a text without changing its sentiment.
FINANCE_TERMS = ("stock", "market", "price", "trading", "investor", "earnings")

# General-purpose sentiment words, keyed by polarity from -1 to 1.
WORDS_BY_POLARITY = {
    1.0: "best excellent outstanding superb",
    0.75: "great impressive remarkable stellar",
    0.5: "better confident encouraging good healthy optimistic robust strong upbeat",
    0.25: "decent fair positive solid",
    -0.25: "difficult negative slow soft uncertain",
    -0.5: "bad disappointing gloomy pessimistic poor sluggish weak worrying worse",
    -0.75: "bleak dire dismal grim",
    -1.0: "awful disastrous terrible worst",
}

# Modifiers that scale the next word's polarity, keyed by factor. A negative factor is a negation.
MODIFIERS_BY_FACTOR = {
    1.5: "extremely hugely",
    1.25: "highly really very",
    0.5: "slightly somewhat",
    -0.5: "hardly never no not",
}
