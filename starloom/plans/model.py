"""The lending star model: declared source tables and star outputs.

Six operational tables (locations, library, authors, books, patrons, transactions)
and a change feed of loans are the sources. The star has four dimensions (book,
time, patron, library), two key maps and the lending fact.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.spec import ForeignKey, TableSpec


def _rating_in_range():
    rating = F.col("rating")
    return rating.isNull() | rating.between(1, 10)


LOCATIONS = TableSpec(
    name="locations",
    fields=(("location_id", "bigint"), ("city", "string"), ("state", "string"), ("zip_code", "string")),
    key=("location_id",),
    max_lengths={"city": 30, "state": 30, "zip_code": 10},
    unique=(("city", "state", "zip_code"),),
)
LIBRARY = TableSpec(
    name="library",
    fields=(("library_id", "bigint"), ("name", "string"), ("location_id", "bigint")),
    key=("library_id",),
    max_lengths={"name": 30},
    foreign_keys=(ForeignKey(("location_id",), "locations", ("location_id",)),),
)
AUTHORS = TableSpec(
    name="authors",
    fields=(("author_id", "bigint"), ("last_name", "string"), ("first_name", "string"), ("birthdate", "date")),
    key=("author_id",),
    required=("last_name",),
    max_lengths={"last_name": 30, "first_name": 30},
)
BOOKS = TableSpec(
    name="books",
    fields=(("book_id", "string"), ("title", "string"), ("author_id", "bigint"), ("rating", "int")),
    key=("book_id",),
    required=("title",),
    max_lengths={"book_id": 20, "title": 50},
    foreign_keys=(ForeignKey(("author_id",), "authors", ("author_id",)),),
    checks=(("rating_range", _rating_in_range),),
)
PATRONS = TableSpec(
    name="patrons",
    fields=(
        ("patron_id", "bigint"),
        ("last_name", "string"),
        ("first_name", "string"),
        ("street_address", "string"),
        ("location_id", "bigint"),
    ),
    key=("patron_id",),
    required=("last_name",),
    max_lengths={"last_name": 30, "first_name": 30, "street_address": 50},
    foreign_keys=(ForeignKey(("location_id",), "locations", ("location_id",)),),
)
TRANSACTIONS = TableSpec(
    name="transactions",
    fields=(
        ("transaction_id", "bigint"),
        ("patron_id", "bigint"),
        ("book_id", "string"),
        ("transaction_date", "date"),
        ("transaction_type", "int"),
        ("costs", "decimal(18,2)"),
        ("duration", "bigint"),
        ("library_id", "bigint"),
    ),
    key=("transaction_id",),
    required=("transaction_date", "transaction_type", "costs", "library_id"),
    max_lengths={"book_id": 20},
    foreign_keys=(
        ForeignKey(("patron_id",), "patrons", ("patron_id",)),
        ForeignKey(("book_id",), "books", ("book_id",)),
        ForeignKey(("library_id",), "library", ("library_id",)),
    ),
)
LOAN_FEED = TableSpec(
    name="loan_feed",
    fields=(
        ("feed_seq", "bigint"),
        ("ingested_at", "timestamp"),
        ("op", "string"),
        ("transaction_id", "bigint"),
        ("patron_id", "bigint"),
        ("book_id", "string"),
        ("transaction_date", "string"),
        ("transaction_type", "int"),
        ("costs", "string"),
        ("duration", "bigint"),
        ("library_id", "bigint"),
    ),
    key=("feed_seq",),
    required=("ingested_at", "op", "transaction_id"),
)



def _member_feed(table: TableSpec) -> TableSpec:
    """The change feed of a table: its rows as they became, null but for the key on deletes."""
    change = (("feed_seq", "bigint"), ("ingested_at", "timestamp"), ("op", "string"))
    return TableSpec(
        name=f"{table.name.removesuffix('s')}_feed", fields=change + table.fields, key=("feed_seq",), required=("ingested_at", "op", *table.key)
    )


BOOK_FEED = _member_feed(BOOKS)
PATRON_FEED = _member_feed(PATRONS)
LIBRARY_FEED = _member_feed(LIBRARY)

# Parents before children: the order in which sources load and are checked.
SOURCES = (LOCATIONS, LIBRARY, AUTHORS, BOOKS, PATRONS, TRANSACTIONS)
SOURCE_SPECS = {spec.name: spec for spec in SOURCES}
ALL_INPUT_SPECS = {**SOURCE_SPECS, LOAN_FEED.name: LOAN_FEED}

DIM_BOOK = TableSpec(
    name="dim_book",
    fields=(("id", "bigint"), ("title", "string"), ("rating", "int"), ("author", "string")),
    key=("id",),
    required=("title",),
    max_lengths={"title": 32, "author": 32},
)
DIM_TIME = TableSpec(
    name="dim_time",
    fields=(("id", "bigint"), ("year", "int"), ("month", "int"), ("day", "int")),
    key=("id",),
)
PATRON_STAGE = TableSpec(
    name="patron_stage",
    fields=(("id_dim", "bigint"), ("id_alt", "bigint"), ("last_name", "string"), ("city", "string"), ("state", "string")),
    key=("id_dim",),
)
DIM_PATRON = TableSpec(
    name="dim_patron",
    fields=(("id", "bigint"), ("last_name", "string"), ("city", "string"), ("state", "string")),
    key=("id",),
    required=("city", "state"),
    max_lengths={"last_name": 32, "city": 32, "state": 32},
)
DIM_LIBRARY = TableSpec(
    name="dim_library",
    fields=(
        ("id", "bigint"),
        ("library_name", "string"),
        ("city", "string"),
        ("state", "string"),
        ("zip_code", "string"),
    ),
    key=("id",),
    required=("library_name", "city", "state", "zip_code"),
    max_lengths={"library_name": 30, "city": 30, "state": 30, "zip_code": 10},
    unique=(("library_name", "city", "state", "zip_code"),),
)
PATRON_KEY_MAP = TableSpec(
    name="patron_key_map", fields=(("id_alt", "bigint"), ("id_dim", "bigint")), key=("id_alt",), required=("id_dim",)
)
LIBRARY_KEY_MAP = TableSpec(
    name="library_key_map", fields=(("id_alt", "bigint"), ("id_dim", "bigint")), key=("id_alt",), required=("id_dim",)
)
FACT_LEND = TableSpec(
    name="fact_lend",
    fields=(
        ("t", "bigint"),
        ("lib", "bigint"),
        ("book", "bigint"),
        ("patron", "bigint"),
        ("costs", "decimal(18,2)"),
        ("duration", "bigint"),
    ),
    key=("t", "lib", "book", "patron"),
    foreign_keys=(
        ForeignKey(("t",), "dim_time", ("id",)),
        ForeignKey(("lib",), "dim_library", ("id",)),
        ForeignKey(("book",), "dim_book", ("id",)),
        ForeignKey(("patron",), "dim_patron", ("id",)),
    ),
)
FACT_LEND_KEYED = TableSpec(
    name="fact_lend",
    fields=(("id", "bigint"),) + FACT_LEND.fields,
    key=("id",),
    required=("t", "lib", "book", "patron"),
    foreign_keys=FACT_LEND.foreign_keys,
)
