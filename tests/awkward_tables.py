"""Small synthetic edge-case datasets covering a full set of input tables."""

import math
import random
from pathlib import Path

from tests.support import day, add_row_ids, write_tables

NAN, INF = math.nan, math.inf
SALES_HEADER = "id,date,store_nbr,family,sales,onpromotion"
NEWS_HEADER = "title,description,content,publishedAt,url"

EDGE_CASE_TEXTS = [
    (None, None, None),
    ("", "", ""),
    (" \u00a0", "\t\r\n", "\u3000\u2003"),
    ("a", "", "b"),
    ("exactly 10", None, None),
    ("exactly 11.", None, None),
    ("VERY good, not", "bad", "very very superb; superb"),
    ("Swinging winners win", "a.b axb (c)", "new\u00a0high, new high"),
    ("NAÏVE or nai\u0308ve", "good2bad", "\u200bgood\u200b 市場 рынок 📈"),
    ('He said "crash", twice', 'back\\slash \\"', "line\nbreak\r\nand\rreturn\n"),
    ("NA", "null", " padded "),
    ("#comment", "\ufeffmarked", "[SEP] x≠y ##ing"),
    ("📈" * 51, "é" * 100, "word " * 400 + "slump"),
    ("bullish again", "shareholders sell", "x" * 101 + " " + "x" * 100),
    ("superb plain plain plain plain", None, None),
    ("fair plain", None, "slump win"),
    ("𝐚win 𝐚good", "📈crash📈 📈good", "slump𠀀"),
]

LEXICON_TERMS = [
    ("win", "positive", False, None, None),
    ("new high", "positive", True, None, None),
    ("slump", "negative", False, -0.5, None),
    ("crash", None, True, None, None),
    ("a.b", "neutral", False, None, None),
    ("(c)", "neutral", False, None, None),
    ("back\\slash", "neutral", False, None, None),
    ("nowhere", "negative", False, None, None),
    ("good", None, False, 0.625, None),
    ("bad", None, False, -0.625, None),
    ("fair", None, False, 0.125, None),
    ("plain", None, False, 0.0, None),
    ("naïve", None, False, -0.25, None),
    ("superb", None, False, 1.0, 0.5),
    ("very", None, False, None, 1.25),
    ("not", None, False, None, -0.5),
]

WORDPIECE_TOKENS = [
    "a",
    "b",
    "x",
    "##x",
    "good",
    "go",
    "##od",
    "win",
    "##ner",
    "##s",
    "naive",
    "e",
    "##e",
]
WORDPIECE_TOKENS += [
    "sep",
    "[",
    "]",
    "#",
    "=",
    ",",
    ".",
    "市",
    "word",
    "very",
    "exactly",
    "1",
    "##0",
]


def _make_sales_rows() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)

    def make_noisy_series(n_days: int) -> list[float]:
        return [float(rng.randint(20, 30) + 15 * (t % 7)) for t in range(n_days)]

    series = {
        (1, "PANTRY STAPLES"): make_noisy_series(120),
        (2, "PANTRY STAPLES"): [
            0.0 if t % 9 == 0 else v for t, v in enumerate(make_noisy_series(100))
        ],
        (None, "PANTRY STAPLES"): make_noisy_series(20),
        (1, "PANTRY/STAPLES"): make_noisy_series(84),
        (1, "pantry staples "): make_noisy_series(22),
        (1, 'CAFÉ, "12\\'): make_noisy_series(45),
        (-1, ""): make_noisy_series(40),
        (1, "ONE TRAINING DAY"): make_noisy_series(15),
        (1, "NO TRAINING DAY"): make_noisy_series(14),
        (1, "SEVEN TRAINING DAYS"): make_noisy_series(21),
        (1, "CONSTANT"): [0.1] * 90,
        (1, "WEEKLY"): [float(1 + t % 7) for t in range(90)],
        (1, "RISING"): [float(1 + t) for t in range(60)],
        (1, "ALL ZERO"): [0.0, None, NAN] * 10,
        (1, "BAD TRAINING"): make_noisy_series(10) + [-1.0] + make_noisy_series(70),
        (1, "BAD HOLDOUT"): make_noisy_series(75) + [-3.0, -0.5] + make_noisy_series(5),
        (1, None): make_noisy_series(30),
    }
    history = [
        (
            day(t),
            store,
            family,
            amount,
            0 if family == "CONSTANT" else rng.choice([0, 1, 4, None]),
        )
        for (store, family), amounts in series.items()
        for t, amount in enumerate(amounts)
    ]
    history += [(day(130), 2, "PANTRY STAPLES", amount, 1) for amount in (5.0, -5.0)]
    history += [(None, 1, "UNDATED", 3.0, 1), (None, 1, "PANTRY STAPLES", 3.0, 1)]
    history = add_row_ids(history)
    horizon = [
        (date, store, family, rng.choice([0, 2, None]))
        for store, family in [*series, (7, "UNKNOWN"), (7, "PANTRY STAPLES")]
        for date in [day(140), day(140), *map(day, range(143, 152)), None]
        if family not in ("WEEKLY", "RISING")
    ]
    return history + history[5:8], add_row_ids([*horizon, (None, 1, "RISING", 1)])


def _make_sales_file_rows() -> list[tuple]:
    edge_case_lines = [
        "3,2017-02-30,1,A,1,0",
        "4,2017-1-5,1,A,1,0",
        "5,0000-01-01,1,A,1,0",
        "6,2017-01-05, 1,A,1,0",
        "7,2017-01-05,1.0,A,1,0",
        "9223372036854775808,2017-01-05,1,A,1,0",
        "9223372036854775807,2017-01-05,+1, A ,-.5e1,-0",
        "8,2017-01-05,1,A,1e999,0",
        "9,2017-01-05,1,A,Infinity,0",
        "10,2017-01-05,1,A,1d,0",
        "NA,2017-01-05,1,A,1,0",
        '11,NA,"N/A","",NaN,null',
        "12,2017-01-05,1,A,1",
        "13,2017-01-05,1,A,1,0,",
        '""',
        " ",
    ]
    files = [
        ("history", ""),
        ("history", "\ufeff"),
        ("horizon", "\ufeff\r\n\n"),
        ("history", SALES_HEADER),
        (
            "history",
            f'\ufeff{SALES_HEADER}\r\n1,2017-01-02,1,"A, ""B""\r\nC",2.5,0\r\n\r\n',
        ),
        (
            "history",
            f"\ufeff\n{SALES_HEADER}\n2,2017-01-03,1,A,1,0\n\n2,2017-01-03,1,A,7,0",
        ),
        ("history", "\n".join([SALES_HEADER, *edge_case_lines]) + "\n"),
        (
            "history",
            '\ufeff"sales",note,id,date,family,store_nbr,onpromotion\n9,x,1,,B,,\n',
        ),
        ("history", "id,date,Family\n20,2017-01-02,A\n"),
        ("horizon", "id,date,store_nbr,family,onpromotion\n900001,2017-07-01,1,A,2\n"),
        ("horizon", "date\n2017-07-01\n"),
    ]
    return add_row_ids((f"file_{index}.csv", *file) for index, file in enumerate(files))


def _make_news_file_rows() -> list[tuple]:
    def format_csv_record(fields: tuple) -> str:
        return (
            ",".join('"' + (field or "").replace('"', '""') + '"' for field in fields)
            + ",,u"
        )

    file_contents = [
        "",
        NEWS_HEADER + "\n",
        "\ufeff"
        + "\r\n".join(
            [NEWS_HEADER, *map(format_csv_record, EDGE_CASE_TEXTS), "", "too,few"]
        ),
        'url,extra,title\nu,e,"a ""long"" one' + ', ""more""' * 20_000 + '"\n',
    ]
    return add_row_ids(
        (f"news_{index}.csv", content) for index, content in enumerate(file_contents)
    )


def _make_run_rows() -> tuple[list[tuple], list[tuple]]:
    malformed_logits = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 0.0],
        [NAN, 0.0, 0.0],
        [-INF, 0.0, 1.0],
    ]
    scores = [(1, label, [0.0, 0.0, 0.0]) for label in (0, 1, 2, 3, -1, None)]
    scores += [(1, 0, logits) for logits in malformed_logits] + [
        (2, 1, logits) for logits in malformed_logits
    ]
    scores += [
        (3, 0, [-4000.0, 4000.0, 4000.0]),
        (3, 1, [1.0, 2.0, 0.5]),
        (4, 2, [0.0, 0.0, 90.0]),
    ]
    learning_curves = {
        1: [0.5, 0.7, 0.7, 0.6, 0.65, 0.9],
        2: [NAN, None],
        3: [0.4],
        4: [0.1, None, 0.1, NAN, 0.1, 0.2, INF, 0.3, 0.3, 0.3, 0.3, 0.3],
    }
    logs = [
        (
            run_id,
            2 * index + 1,
            value,
            None,
            value,
            value,
            None if run_id == 1 else value,
        )
        for run_id, curve in learning_curves.items()
        for index, value in reversed(list(enumerate(curve)))
    ]
    logs += [(3, 2, 0.9, 0.9, 0.9, 0.9, 0.9), (3, 2, None, None, None, None, None)]
    return add_row_ids(scores), add_row_ids(logs)


def write_edge_case_tables(output_dir: Path) -> str:
    history, horizon = _make_sales_rows()
    scores, logs = _make_run_rows()
    timestamps = [
        "2017-01-31T23:00:00-05:00",
        "2017-01-31",
        "2017-02-30",
        "0000-01-01",
        "soon",
        None,
    ]
    timestamps += ["0001-01-01", "9999-12-31T00:00:00Z", "1582-10-10"]
    articles = [
        (*text, timestamps[i % len(timestamps)], "u")
        for i, text in enumerate(EDGE_CASE_TEXTS * 12)
    ]
    labels = ["Neutral"] * 7 + [
        "Positive",
        "Positive",
        "Negative",
        "positive ",
        "",
        None,
    ]
    labelled_rows = [
        (*article, labels[i % len(labels)]) for i, article in enumerate(articles)
    ]
    cleaned_rows = [(*row[:3], row[-1] and row[-1].lower()) for row in labelled_rows]
    models = [
        (1, "PANTRY STAPLES", day(300), 0, 0, 9.0, [], [], [], []),
        (
            1,
            "PANTRY STAPLES",
            day(50),
            1,
            1,
            0.02,
            [0.3, -0.1],
            [0.2],
            [0.1],
            [-0.5, 0.0],
        ),
        (2, "PANTRY STAPLES", day(200), 0, 0, 0.0, [], [], [], []),
        (
            1,
            "ONE TRAINING DAY",
            day(0),
            2,
            1,
            0.01,
            [0.1] * 5,
            [0.1] * 5,
            [0.2, 0.1],
            [0.2, 0.1],
        ),
        (
            1,
            "SEVEN TRAINING DAYS",
            day(0),
            1,
            1,
            0.01,
            [0.1] * 5,
            [],
            [0.2, 0.1],
            [0.3],
        ),
        (1, "PANTRY/STAPLES", day(69), 0, 0, 0.0, [3.0], [1.5], [], []),
        (1, "BAD HOLDOUT", day(1), 0, 1, 0.0, [], [], [], []),
        (99, "CLOSED", day(1), 0, 1, 1e-12, [], [], [], []),
    ]
    special_tokens = [("[PAD]", 0), ("[UNK]", 100), ("[CLS]", 101), ("[SEP]", 102)]
    return write_tables(
        output_dir,
        sales_history=history,
        sales_horizon=horizon,
        sales_files=_make_sales_file_rows(),
        saved_models=add_row_ids(models),
        news_articles=add_row_ids(articles),
        news_files=_make_news_file_rows(),
        labelled_news=add_row_ids(labelled_rows),
        cleaned_news=add_row_ids(cleaned_rows),
        sentiment_terms=LEXICON_TERMS,
        subword_vocab=special_tokens
        + [(token, 200 + index) for index, token in enumerate(WORDPIECE_TOKENS)],
        scored_examples=scores,
        epoch_logs=logs,
    )
