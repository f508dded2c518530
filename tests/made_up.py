"""Small test inputs. All people, places and texts, valid or malformed, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presslake.sources.dataset import SCHEMAS
from presslake.warehouse.schema import NameLists

START = datetime(2024, 3, 10, 1, 58)

LISTS = {
    "article_types": [(1, "News"), (2, "Review"), (3, 'Op-Ed, "Signed"')],
    "news_desks": [
        (7, "Cars"),
        (3, "Bars"),
        (9, "Statehouse"),
        (4, "Athletics"),
        (5, "Café"),
    ],
    "section_names": [(2, "World"), (1, "Words"), (5, " Arts & Leisure ")],
}
STATES = [
    ("Orvessa", True),
    ("Péravel", True),
    ("District of Averlane", True),
    ("North Eskary", False),
]
LEXICON = [
    ("good", 3),
    ("bad", -3),
    ("élan", 2),
    ("win", 4),
    ("meh", 0),
    ("not good", -2),
    ("not good enough", -1),
    ("good enough", 1),
    ("can't", -1),
    ("Loud", -5),
]
WEIGHTS = [
    ("[PAD]", -0.5),
    ("[UNK]", -1.25),
    ("good", 31.0),
    ("bad", -29.0),
    ("harbor", 0.75),
    ("win", 400.0),
]

TEXTS = [
    None,
    "",
    " ",
    "?!...",
    "Good  harbor\tbudget",
    "not good enough, not GOOD; good enough",
    "Budget-cut: bad, bad ’news’ at the Café",
    "no break good\nriver ferry VOTE",
    'a "quoted" back\\slash, \r\n and 🌊 win ',
    "budgets and harbors voted jalapeños 港町",
    "one two three four five six seven eight nine ten good élan",
    "meh can't loud",
    "good bad",
]
PEOPLE = [
    "Orm, Tavi",
    "ORM, TAVI",
    "Orm, Tavi Jr",
    "Orm, Tavi, Jr.",
    "Orm, Tava",
    "Örm, Tavi",
    "Quell, Ana-Lía B. C. (1946-2004)",
    "Solo",
    "Pell,  Iv  V",
    "Brask, ",
    "",
    None,
]
PLACES = [
    "Orvessa",
    "ORVESSA",
    "péravel",
    "District Of Averlane",
    "North Eskary",
    " Orvessa",
    "Eskary (Orv)",
    "",
    None,
]
DATES = [
    "2012-01-01T23:58:00-0800",
    "2016-12-31T00:01:00+0900",
    "2013-02-28",
    "2014-06-15T12:00:00+0000",
    "1999-12-31T23:59:59-0500",
    "2020-02-30T10:00:00+0000",
    "2019-5-1",
    "0000-01-01",
    "undated",
    "",
    None,
]
PARSEABLE_PRINT_PAGES = ["1", "1", "07", " 8 ", "25A", "2.5", "7."]
PRINT_PAGES = [*PARSEABLE_PRINT_PAGES, "A25", "15-7", "NaN", "1\n", "", None, None]
BLANKS = ["", "None", None]
DESKS = [
    "Statehouse",
    "statehouse",
    "Athletics",
    "Athletics Desk",
    "Jars",
    "Cafe",
    "Cafè",
    " ",
]
VALID_SCORES = ["0.25", "0.75", "0.1", "1.", "0.", "3.e-05", ".5"]
SCORES = [*VALID_SCORES, "nan", "0,5", "1.5", "-1.", "1f", "", None]
PAPER = "The Velmar Courier"


def keyword(
    kind: str | None, value: str | None, rank: int | None = 1, major: str | None = "N"
) -> dict:
    return {"name": kind, "value": value, "rank": rank, "major": major}


def article(article_id: str, headline: str | None = "A headline", **fields) -> dict:
    return {"article_id": article_id, "headline": {"main": headline}, **fields}


def hit(article_id: str, headline: str | None = "A headline", **fields) -> dict:
    return {
        "_id": f"press://article/{article_id}",
        "headline": {"main": headline},
        **fields,
    }


def body(*hits: object) -> str:
    return json.dumps(
        {"status": "OK", "response": {"docs": hits, "meta": {"hits": len(hits)}}}
    )


def page(
    response_id: int,
    text: str | None,
    state: str = "ORVESSA",
    page_no: int = 0,
    second: float = 0,
) -> tuple:
    return response_id, state, page_no, START + timedelta(seconds=second), text


def arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def name_lists(spark: SparkSession) -> NameLists:
    return NameLists(*(table(spark, name, LISTS[name]) for name in NameLists._fields))


def write_dataset(folder: Path, tables: dict[str, list]) -> str:
    """Write a Parquet dataset. Omitted lookup tables use defaults; other omitted ones are empty."""
    defaults = LISTS | {"states": STATES, "lexicon": LEXICON, "model_weights": WEIGHTS}
    for name in SCHEMAS:
        rows = tables.get(name, defaults.get(name, []))
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_learnable_tables() -> dict[str, list]:
    """Generate texts whose words determine label and desk, plus edge cases and 5% label noise."""
    rng = random.Random(7)
    lexicon = {f"up{i}": 1 + i % 3 for i in range(12)} | {
        f"down{i}": -1 - i % 3 for i in range(12)
    }
    desks = [name for _, name in LISTS["news_desks"]]

    def make_headline() -> tuple[str, int]:
        word = rng.choice(list(lexicon))
        fillers = [f"word{rng.randrange(900)}" for _ in range(rng.randrange(2, 8))]
        return " ".join(rng.sample([word.upper(), *fillers], len(fillers) + 1)), int(
            lexicon[word] > 0
        )

    def make_desk_article(article_id: str) -> dict:
        desk = rng.choice(desks)
        raw_desk = desk if rng.random() < 0.8 else rng.choice([*BLANKS, "Misspelled"])
        return article(
            article_id,
            make_headline()[0],
            news_desk=raw_desk,
            abstract=f"On {desk} matters",
        )

    edge_cases = [(text, 0) for text in TEXTS]
    labelled = [make_headline() for _ in range(1200)] + edge_cases
    return {
        "lexicon": list(lexicon.items()),
        "raw_headlines": [(i, None, text) for i, (text, _) in enumerate(labelled)],
        "labelled_headlines": [
            (i, None, text, label ^ (rng.random() < 0.05) if text else -1 + i % 2)
            for i, (text, label) in enumerate(labelled)
        ],
        "articles": [make_desk_article(f"a{i}") for i in range(400)]
        + [article(f"odd{i}", text) for i, text in enumerate(TEXTS)],
    }


def make_edge_case_tables(seed: int = 5) -> dict[str, list]:
    """Generate tables in which most values are missing, duplicated, tied or malformed."""
    rng = random.Random(seed)
    articles = [_make_edge_case_article(rng, f"a{i:03d}") for i in range(260)]
    person_keywords = [
        keyword("persons", f"Crowd{i}, Member", i % 7) for i in range(1003)
    ]
    articles[1]["keywords"] = person_keywords + [keyword("glocations", "Orvessa")]
    articles[2]["keywords"] = person_keywords[950:] + [keyword("persons", "Orm, Tavi")]
    subject_keywords = [keyword("subject", f"T{i}") for i in range(999)]
    articles[3]["keywords"] = subject_keywords + [keyword("glocations", "Orvessa", 2)]
    articles[4]["byline"] = {
        "person": [{"lastname": f"L{i}", "rank": -i} for i in range(1001)]
    }
    articles[5]["byline"] = {"person": [{"role": "r" * 256}]}
    articles[6]["keywords"] = [
        keyword("creative_works", "é" * 256),
        keyword("subject", "é" * 255),
    ]
    ids = [row["article_id"] for row in articles]
    scored_ids = [*ids, "a000", "ghost"] + ["a007"] * 20
    entries = [
        (i, rng.choice(scored_ids), rng.choice(TEXTS), rng.choice(SCORES))
        for i in range(600)
    ]
    dates = [None, date(2004, 1, 1), date(2013, 7, 1), date(2013, 12, 31)]
    return {
        "articles": articles,
        "article_ids": [
            (1000 + 3 * i, article_id)
            for i, article_id in enumerate([*ids[::2], "withdrawn"])
        ],
        "headline_scores": entries + entries[::9],
        "search_pages": _make_edge_case_pages(rng, articles),
        "raw_headlines": [
            (i, rng.choice(dates), rng.choice(TEXTS)) for i in range(-3, 120)
        ],
        "labelled_headlines": [
            (i, rng.choice(dates), rng.choice(TEXTS), rng.choice([0, 1, 1, -1]))
            for i in range(120)
        ],
    }


def _make_edge_case_article(rng: random.Random, article_id: str) -> dict:
    choice = rng.choice
    values_by_kind = {
        "persons": PEOPLE,
        "glocations": PLACES,
        "organizations": [
            "Orm Athletic Club",
            "club, athletic",
            "Athletics Club",
            "a:b",
            "",
            None,
        ],
        "subject": ["Ferries", "FERRIES", "persons", "", None],
        "Persons": PEOPLE,
        None: ["glocations"],
    }
    weighted_kinds = [*values_by_kind, "glocations", "glocations", "persons"]
    kinds = [choice(weighted_kinds) for _ in range(rng.randrange(9))]
    ranks = [1, 1, 2, 9, None, 2**40]
    flags = ["Y", "y", "N", None]
    keywords = [
        keyword(kind, choice(values_by_kind[kind]), choice(ranks), choice(flags))
        for kind in kinds
    ]
    authors = [
        {
            "firstname": choice(["Ilse", "ilse", "éva", "", None]),
            "middlename": choice([None, None, "", "Q."]),
            "lastname": choice(["Marn", " Marn", "", None]),
            "qualifier": choice([None, None, "Jr", ""]),
            "role": choice(["writer", None]),
            "rank": choice([1, 1, 2, None]),
        }
        for _ in range(rng.randrange(4))
    ]
    return {
        "article_id": article_id,
        "web_url": choice(
            [None, f"https://paper.example/{article_id}", "https://paper.example/"]
        ),
        "abstract": choice(TEXTS),
        "lead_paragraph": choice(TEXTS),
        "source": choice([PAPER] * 4 + [PAPER.upper(), f"{PAPER} ", "Wire", "", None]),
        "print_page": choice(PRINT_PAGES),
        "print_section": choice(["A", "a", "1", "B", "Sunday", "ééééé", "", None]),
        "pub_date": choice(DATES),
        "document_type": choice(["article", "article", "Article", "multimedia", None]),
        "news_desk": choice(DESKS + BLANKS),
        "section_name": choice(
            ["World", "Words", "Word", "Worlds", "Arts", "None", "", None]
        ),
        "type_of_material": choice(["News", "news", "Op-Ed", "", None]),
        "word_count": choice([0, 1800, 2**31 - 1, 2**31, -(2**31) - 1, None]),
        "headline": choice([None] + [{"main": choice(TEXTS)}] * 9),
        "byline": choice(
            [None, {"person": None}]
            + [{"original": choice(["By A. Ferry", None]), "person": authors}] * 6
        ),
        "keywords": choice([None, [*keywords, None]] + [keywords] * 8),
    }


def _make_edge_case_pages(rng: random.Random, articles: list[dict]) -> list[tuple]:
    def to_hit(row: dict, keep_all_fields: bool = False) -> dict:
        names = [name for name in row if name != "article_id"]
        fields = {
            name: row[name] for name in names if keep_all_fields or rng.random() > 0.1
        }
        if fields.get("print_page") == "1" and rng.random() < 0.5:
            fields["print_page"] = 1
        return {
            "_id": rng.choice(["press://article/", "x/y/", ""]) + row["article_id"],
            **fields,
        }

    def sample_offset_seconds() -> float:
        return rng.choice([60 * rng.randrange(14), rng.random() * 9000])

    null_placement = {"print_page": None, "print_section": None}
    edge_case_bodies = [
        None,
        "",
        "<html>Busy</html>",
        "3",
        "[]",
        '{"fault": {"code": 429}}',
        '{"response": {"docs": null}}',
        '{"response": {"docs": {"0": {"_id": "object"}}}}',
        "{'response': {'docs': [{'_id': 'single-quoted'}]}}",
        body(),
        body(hit("cut"))[:-2],
        body(hit("trailed")) + " and more",
        body(hit("twice")) + "," + body(),
        body(
            {"_id": None},
            {"_id": ""},
            {"_id": "press://article/"},
            {},
            None,
            7,
            hit("last"),
        ),
        body(
            hit(
                "mistyped",
                word_count="many",
                keywords="none",
                byline=[],
                **null_placement,
            )
        ),
    ]
    bodies = [
        body(*(to_hit(row, keep_all_fields=True) for row in articles[:7])),
        *edge_case_bodies,
    ]
    skewed_articles = articles[7:] + articles[7:8] * 60
    bodies += [
        body(*(to_hit(rng.choice(skewed_articles)) for _ in range(8)))
        for _ in range(60)
    ]
    states = ["ORVESSA", "ORVESSA", "PÉRAVEL", "NORTH ESKARY", "orvessa", "_A/B 100%+."]
    pages = [
        page(
            7 * i + 3,
            text,
            rng.choice(states),
            rng.randrange(11),
            sample_offset_seconds(),
        )
        for i, text in enumerate(bodies)
    ]
    pages += [page(9000 + n, body(), "WHOLE", n, 120 * n) for n in range(10)]
    pages.append(page(9100, None, "SILENT", 0, 86_400 * 40))
    pages.append(page(9101, body(), "WHOLE", 0, 1200.000001))
    pages += pages[::8]
    rng.shuffle(pages)
    return pages
