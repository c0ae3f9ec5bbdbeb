"""Small test input tables. All papers, members and scores are synthetic, and malformed values are intentional."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallyrank.functions.votes import PARTIES, VOTES

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_VOTE_COLUMNS = dict.fromkeys(VOTES, _TEXT)
_CONDITION_FIELDS = {"feature": _TEXT, "feature_value": _INT}

SCHEMAS = {
    "bib_dump": {"entry_no": _LONG, "raw_text": _TEXT},
    "bib_updates": {
        "update_id": _LONG,
        "issued_at": _TIME,
        "withdrawn": pa.bool_(),
        "raw_text": _TEXT,
    },
    "citation_links": {
        "notice_id": _LONG,
        "citing_id": _TEXT,
        "cited_id": _TEXT,
        "reported_at": _TIME,
    },
    "vote_lines": {"line_no": _LONG, "line_text": _TEXT},
    "vote_records": {
        "row_id": _LONG,
        "chamber": _TEXT,
        "party": _TEXT,
        **_VOTE_COLUMNS,
    },
    "new_votes": {"sheet_id": _LONG, "cast_at": _TIME, **_VOTE_COLUMNS},
    "prediction_log": {
        **{
            "score_id": _LONG,
            "study_id": _LONG,
            "learner": _TEXT,
            "setting": _INT,
            "resample_no": _INT,
        },
        **{"case_id": _LONG, "actual": _TEXT, "predicted": _TEXT, "scored_at": _TIME},
    },
    "tree_nodes": {
        **{
            "node_id": _LONG,
            "model_name": _TEXT,
            "trial_no": _INT,
            "trial_weight": pa.float64(),
        },
        **{"parent_id": _LONG, **_CONDITION_FIELDS, "leaf_party": _TEXT},
    },
    "model_rules": {
        **{
            "rule_id": _LONG,
            "model_name": _TEXT,
            "conditions": pa.list_(pa.struct(_CONDITION_FIELDS)),
        },
        **{"party": _TEXT, "confidence": pa.float64()},
    },
}


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the schema of ``table_name``."""
    schema = pa.schema(SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir, **tables):
    """Write each table to a Parquet file in ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def day(offset_days):
    return datetime(2025, 1, 1) + timedelta(days=offset_days)


def record(paper_id, title, *cited_ids):
    return (
        f"#*{title}\n#@A. Nobody\n#index{paper_id}\n"
        + "".join(f"#%{cited_id}\n" for cited_id in cited_ids)
        + "\n"
    )


SAMPLE_PAPERS = [
    record("a", "Alpha", "b", "c"),
    record("b", "Beta", "c", "d"),
    record("c", "Gamma", "a", "b", "x"),
    record("d", "Delta"),
    record("e", "Epsilon", "a", "a", "c"),
    record("f", "Zeta"),
]

_EDGE_CASE_ENTRIES = [
    *SAMPLE_PAPERS,
    None,
    "",
    "#*#*",
    " \n",
    "no opening tag #index007 #%a #%7",
    "\N{BYTE ORDER MARK}#*Marked#indexm#%a",
    "#*ends in a hash #indexh#%a#",
    "*starts with a star#indexs#%h",
    record("a", 'Alpha\t"again"\r\nover two lines', "a", "007", "B"),
    record("c", "Gamma", "a", "b", "x"),
    record(
        "g", "\N{NO-BREAK SPACE}Zo\N{LATIN SMALL LETTER E WITH DIAERESIS} ", "g", "a"
    )
    + record("i", "", "g", "i"),
    "#*C# notes\r\n#indexp4-x\r\n#indexp5\r\n#%\r\n#%a_y\r\n#!cut #* here\r\n#%b\r\n",
    "#*Spaced\n#index 7\n#index8\n#%a\n#%#%b",
]

_EDGE_CASE_UPDATES = [
    (1, day(5), False, record("a", "Alpha, second edition", "c", "c")),
    (1, day(5), False, record("a", "Alpha, second edition", "c", "c")),
    (2, day(1), False, record("a", "Alpha, issued earlier but delivered later", "b")),
    (3, day(2), True, "#*\n#indexb\n"),
    (4, day(2), True, "#*\n#indexunknown\n#%a\n"),
    (5, day(3), True, "#*\n#indexe\n"),
    (6, day(3), False, record("e", "Epsilon, back again", "n")),
    (
        7,
        day(4),
        False,
        record("n", "New, draft", "a")
        + "#*no id\n#%a\n"
        + record("n", "New", "e", "c"),
    ),
    (8, day(4), False, None),
    (9, day(1), False, record("b", "Beta, older than its withdrawal", "a")),
    (
        7,
        day(4),
        False,
        record("n", "New, draft", "a")
        + "#*no id\n#%a\n"
        + record("n", "New", "e", "c"),
    ),
]


def _make_edge_case_citations():
    rng = random.Random(1)
    ids = [f"{i:03d}" for i in range(30)]
    edges = [
        (rng.choice(ids), "hub" if rng.random() < 1 / 3 else rng.choice(ids))
        for _ in range(150)
    ]
    edges += [("hub", cited_id) for cited_id in ids[:20]] + [("001", "002")] * 12
    edges += [
        ("p", "q"),
        ("q", "p"),
        ("self", "self"),
        ("001", "dead end"),
        ("HUB", " hub"),
        ("1", "01"),
    ]
    edges += [(f"chain{i}", f"chain{i + 1}") for i in range(7)]
    edges += [
        (None, "hub"),
        ("001", None),
        ("", "hub"),
        ("only here", ""),
        (None, None),
    ]
    timestamps = [None, day(0), day(89.99999), day(90), day(300), day(364.99999)]
    notices = [(3 * i, *edge, rng.choice(timestamps)) for i, edge in enumerate(edges)]
    return notices + notices[::9]


def members(n, seed=2):
    """Generate ``n`` rows of a party and 16 votes. Parties have opposite biases but share a few frequent patterns."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        label = int(rng.random() < 0.42)
        party_votes = ["yn"[(position + label) % 2] for position in range(len(VOTES))]
        votes = [
            vote if rng.random() < 0.35 else rng.choice("yyyynnnn?")
            for vote in party_votes
        ]
        rows.append(
            (
                PARTIES[label],
                *(
                    rng.choice(["y" * 16, "y" * 16, "?" * 16])
                    if rng.random() < 0.2
                    else votes
                ),
            )
        )
    return rows


def _make_edge_case_records():
    rng = random.Random(3)
    chambers = ["upper", "upper", "lower", "Lower", "", None]
    rows = [(rng.choice(chambers), *member) for member in members(200)]
    rows += [
        ("alone", "democrat", *"n" * 16),
        *[("one party", "republican", *"ny" * 8)] * 3,
    ]
    rows += [("upper", party, *"y" * 16) for party in (None, "", "Democrat", "green")]
    rows += [
        ("lower", "democrat", vote, *"n" * 15)
        for vote in (None, "", "Y", " y", "\N{GRINNING FACE}", "￯")
    ]
    ids = rng.sample(range(-50, 5000), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _make_edge_case_lines():
    valid = "democrat" + ",y" * 16
    lines = [",".join(member) for member in members(90, seed=4)]
    lines[10:10] = [
        None,
        "",
        "\r",
        "\r\r",
        valid + "\r",
        valid + "\r\r",
        '"democrat","?"' + ",n" * 15,
        valid + ",",
    ]
    lines[50:50] = [
        f"{valid}\n{valid}",
        f"{valid}\r{valid}",
        valid + "\n",
        "party," + ",".join(VOTES),
        "," * 16,
    ]
    lines[70:70] = [
        'democrat,""y""' + ",n" * 15,
        'democrat,"' + ",n" * 15,
        "democrat" + ",y" * 15 + ", y",
        "a;b",
    ]
    return [
        (2 * i, line) for i, line in enumerate(["\N{BYTE ORDER MARK}" + valid, *lines])
    ][::-1]


def _make_edge_case_sheets():
    sheets = [
        (7 * i, None if i % 5 == 0 else day(i), *votes)
        for i, (_, *votes) in enumerate(members(40, seed=5))
    ]
    sheets += [(1, day(1), None, *"y" * 15), (2, day(1), *"y" * 15, "N")]
    return sheets + sheets[::4]


def _make_edge_case_prediction_log():
    rng = random.Random(6)
    classes = [*PARTIES * 6, "Republican", "green", None]
    rows = [
        (
            study,
            learner,
            setting,
            resample,
            case,
            rng.choice(classes),
            rng.choice(classes),
            day(rng.randrange(3)),
        )
        for study in (1, 2)
        for learner, setting in (("knn", 5), ("knn", 10), ("tree", 1))
        for resample in (1, 2, 3)
        for case in (*range(8), 0)
    ]
    rows += [
        (3, "knn", k, 1, case, "democrat", "democrat", day(0))
        for k in (5, 7)
        for case in range(4)
    ]
    rows += [
        (4, "tree", 1, 1, case, PARTIES[case % 2], PARTIES[1 - case % 2], day(0))
        for case in range(4)
    ]
    rows += [(5, "rules", 1, 1, 1, None, "democrat", day(0))]
    log = [(score_id, *row) for score_id, row in enumerate(rows)]
    return log + log[::7]


_EDGE_CASE_NODES = [
    (1, "pair", 1, 0.1, None, "ignored at a root", 5, None),
    (2, "pair", 1, 0.1, 1, "hi_yes", 1, "republican"),
    (3, "pair", 1, 0.3, 1, "hi_yes", 0, "democrat"),
    (4, "pair", 2, 0.2, 2, "es_no", 0, "republican"),
    (5, "pair", 4, 0.3, None, None, None, "democrat"),
    (6, "pair", 5, 9.0, 2, "hi_yes", 0, "never reached"),
    (7, "patchy", 1, 1.0, 3, "pff_no", 1, "green"),
    (8, "patchy", 2, -1.0, 1, "esa_yes", 1, "republican"),
    (9, "patchy", 3, 2.0, 1, "no such feature", 0, "democrat"),
    (10, "patchy", 3, 2.0, 1, "hi_no", None, "democrat"),
    (11, "patchy", 3, 2.0, 1, "hi_no", 2, "democrat"),
    (12, "cycle", 1, 1.0, 13, "hi_no", 0, "democrat"),
    (13, "cycle", 1, 1.0, 12, "hi_no", 0, "democrat"),
    (14, "orphan", 1, 1.0, 99, "hi_no", 0, "democrat"),
    (100, "deep", 1, 1.0, None, None, None, None),
    *[
        (
            101 + i,
            "deep",
            1,
            1.0,
            100 + i,
            "crm_no",
            0,
            "republican" if i == 39 else None,
        )
        for i in range(40)
    ],
]

_EDGE_CASE_RULES = [
    (1, "plain", [], "democrat", 0.5),
    (2, "plain", [("hi_yes", 1), ("es_no", 0)], "republican", 0.1),
    (3, "plain", [("hi_yes", 1), ("hi_yes", 1)], "republican", 0.2),
    (4, "plain", [("pff_yes", 1)], "democrat", 0.3),
    (5, "no default", [("esa_no", 1)], "green", 0.0),
    (6, "no default", [("esa_no", 1)], "green", 0.0),
    (7, "broken", None, "democrat", 0.9),
    (8, "broken", [None], "democrat", 0.9),
    (9, "broken", [("hi_yes", 1), ("hi_yes", 0)], "democrat", 0.9),
    (10, "broken", [("unknown", 0)], "democrat", 0.9),
    (11, "broken", [("hi_no", None)], "democrat", 0.9),
]

EDGE_CASE_TABLES = {
    "bib_dump": [(10 * i, text) for i, text in enumerate(_EDGE_CASE_ENTRIES)][::-1],
    "bib_updates": _EDGE_CASE_UPDATES,
    "citation_links": _make_edge_case_citations(),
    "vote_lines": _make_edge_case_lines(),
    "vote_records": _make_edge_case_records(),
    "new_votes": _make_edge_case_sheets(),
    "prediction_log": _make_edge_case_prediction_log(),
    "tree_nodes": _EDGE_CASE_NODES,
    "model_rules": _EDGE_CASE_RULES,
}
