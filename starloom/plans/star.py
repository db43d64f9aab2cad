"""The lending star: dimensions, key maps and the lending fact.

Ids: book, time and patron dimensions share one sequence, in that order; the library
dimension has its own. Within a dimension, ids follow the source key (book_id, the
date, patron_id, library_id), so "the smallest id" of a group is the row with the
smallest source key. Every dimension keeps one row per joined source row; only the
date dimension is deduplicated.

Resolution: a loan's book, patron and library resolve to the smallest dimension id
with equal matching attributes (title and author; last name, city and state; name,
city, state and zip code), so namesakes merge. Nulls never match and every join is
inner, so a loan with a null or dangling reference drops out of the fact.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dimensions import Hop, build_date_dimension, denormalize
from starloom.operators.facts import KeyResolution, build_fact, synthetic_key
from starloom.operators.keys import assign_keys
from starloom.operators.lookups import all_present, build_key_map
from starloom.operators.partitions import has_few_rows, partitions_for
from starloom.plans.model import SOURCES
from starloom.sources.extracts import read_sources

BOOK_MATCH = ("title", "author")
PATRON_MATCH = ("last_name", "city", "state")
LIBRARY_MATCH = ("library_name", "city", "state", "zip_code")
MEASURES = ("costs", "duration")
FACT_KEYS = ("t", "lib", "book", "patron")


def read_lending_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six source tables of the lending model, under their declared schemas."""
    return read_sources(spark, source_dir, SOURCES)


def distinct_loans(transactions: DataFrame, keys: tuple[str, ...] = ("transaction_id",)) -> DataFrame:
    """Loans are the distinct transactions rows: an exact repeat counts once.

    The extracts guarantee that rows with equal transaction_id are copies, so the
    deduplication is keyed on transaction_id: the shuffle hashes one column, and
    columns a query does not use are pruned out of it (a full-row distinct would
    carry and compare every column). Plans that join on book_id add it to ``keys``:
    it is equal on copies, and as a key it keeps the aggregation hash-based, where
    a text column taken with first() would force a sort."""
    return transactions.dropDuplicates(list(keys))


LOAN_KEYS_WITH_BOOK = ("transaction_id", "book_id")


def loans_together(transactions: DataFrame, by: tuple[str, ...], keys: tuple[str, ...] = ("transaction_id",)) -> DataFrame:
    """The distinct loans, those equal in ``by`` in one partition.

    Copies of a loan agree in every column, so the shuffle for a join or grouping by
    these columns also brings copies together. Larger tables get more partitions, not
    larger ones, so that the memory of a task doesn't grow with the table."""
    loans = transactions.repartition(partitions_for(transactions), *by)
    return distinct_loans(loans, tuple(dict.fromkeys((*by, *keys))))


def book_rows(books: DataFrame, authors: DataFrame, *more: str) -> DataFrame:
    """books joined to their author: (book_id, title, rating, author).

    This and the next two also take rows of the tables' change feeds; ``more`` names
    columns of theirs to keep."""
    hop = Hop(authors, (("author_id", "author_id"),), (("last_name", "author"),))
    return denormalize(books, [hop], ["book_id", "title", "rating", *more])


def patron_rows(patrons: DataFrame, locations: DataFrame, *more: str) -> DataFrame:
    """patrons joined to their location: (patron_id, last_name, city, state)."""
    hop = Hop(locations, (("location_id", "location_id"),), (("city", "city"), ("state", "state")))
    return denormalize(patrons, [hop], ["patron_id", "last_name", *more])


def library_rows(library: DataFrame, locations: DataFrame, *more: str) -> DataFrame:
    """libraries joined to their location: (library_id, library_name, city, state, zip_code)."""
    hop = Hop(
        locations,
        (("location_id", "location_id"),),
        (("city", "city"), ("state", "state"), ("zip_code", "zip_code")),
    )
    return denormalize(library, [hop], ["library_id", F.col("c.name").alias("library_name"), *more])


# Order keys of the dimensions: the source key first, the attributes as tie-breakers
# so that numbering stays repeatable even if a source key were repeated.
BOOK_ORDER = ("book_id", "title", "rating", "author")
TIME_ORDER = ("date",)
PATRON_ORDER = ("patron_id", "last_name", "city", "state")
LIBRARY_ORDER = ("library_id", "library_name", "city", "state", "zip_code")


class ClassDimensions:
    """Book, time and patron dimensions numbered from one shared sequence.

    Each is built when it is first used. A later table's ids start after the row counts
    of the earlier ones, which needs those tables counted but not numbered.
    """

    def __init__(self, src: dict[str, DataFrame]):
        self.src = src

    @cached_property
    def _books(self) -> DataFrame:
        return book_rows(self.src["books"], self.src["authors"])

    @cached_property
    def _days(self) -> DataFrame:
        """At most one row per calendar day."""
        return build_date_dimension(self.src["transactions"], "transaction_date").checkpoint(eager=True)

    @cached_property
    def _time_start(self) -> int:
        return 1 + self._books.count()

    @cached_property
    def book_keyed(self) -> DataFrame:
        """id, book_id, title, rating, author"""
        return assign_keys(self._books, BOOK_ORDER)

    @cached_property
    def time_keyed(self) -> DataFrame:
        """id, date, year, month, day"""
        return assign_keys(self._days, TIME_ORDER, start=self._time_start, method="bounded")

    @cached_property
    def stage_keyed(self) -> DataFrame:
        """id, patron_id, last_name, city, state"""
        rows = patron_rows(self.src["patrons"], self.src["locations"])
        return assign_keys(rows, PATRON_ORDER, start=self._time_start + self._days.count())

    @property
    def dim_book(self) -> DataFrame:
        return self.book_keyed.select("id", "title", "rating", "author")

    @property
    def dim_time(self) -> DataFrame:
        return self.time_keyed.select("id", "year", "month", "day")

    @property
    def patron_stage(self) -> DataFrame:
        return self.stage_keyed.select(
            F.col("id").alias("id_dim"), F.col("patron_id").alias("id_alt"), "last_name", "city", "state"
        )

    @property
    def dim_patron(self) -> DataFrame:
        return self.patron_stage.select(F.col("id_dim").alias("id"), "last_name", "city", "state")


def build_class_dimensions(src: dict[str, DataFrame]) -> ClassDimensions:
    """Book, time and patron dimensions, ids shared in the order book, time, patron."""
    return ClassDimensions(src)


def library_keyed(src: dict[str, DataFrame]) -> DataFrame:
    """id, library_id, library_name, city, state, zip_code; ids from a sequence of its own."""
    return assign_keys(library_rows(src["library"], src["locations"]), LIBRARY_ORDER)


def build_dim_library(src: dict[str, DataFrame]) -> DataFrame:
    """Library dimension numbered by its own sequence from 1."""
    return library_keyed(src).select("id", *LIBRARY_MATCH)


def build_patron_key_map(src: dict[str, DataFrame], dim_patron: DataFrame) -> DataFrame:
    return build_key_map(patron_rows(src["patrons"], src["locations"]), "patron_id", dim_patron, PATRON_MATCH)


def build_library_key_map(src: dict[str, DataFrame], dim_library: DataFrame) -> DataFrame:
    return build_key_map(library_rows(src["library"], src["locations"]), "library_id", dim_library, LIBRARY_MATCH)


def build_book_key_map(src: dict[str, DataFrame], dim_book: DataFrame) -> DataFrame:
    """book_id -> smallest dim_book id with equal title and author."""
    return build_key_map(book_rows(src["books"], src["authors"]), "book_id", dim_book, BOOK_MATCH)


class Star:
    """Dimensions, key maps and the distinct loans of one build, each made on first use."""

    def __init__(self, src: dict[str, DataFrame]):
        self.src = src
        self.dims = build_class_dimensions(src)

    @cached_property
    def loans(self) -> DataFrame:
        """The distinct loans with a patron, ready for the join on it."""
        with_patron = self.src["transactions"].where(F.col("patron_id").isNotNull())
        return loans_together(with_patron, ("patron_id",), LOAN_KEYS_WITH_BOOK)

    @cached_property
    def dim_library(self) -> DataFrame:
        return build_dim_library(self.src).checkpoint(eager=True)

    @cached_property
    def patron_key_map(self) -> DataFrame:
        return build_patron_key_map(self.src, self.dims.dim_patron)

    @cached_property
    def library_key_map(self) -> DataFrame:
        return build_library_key_map(self.src, self.dim_library)

    @cached_property
    def book_key_map(self) -> DataFrame:
        return build_book_key_map(self.src, self.dims.book_keyed)

    @property
    def fact_lend(self) -> DataFrame:
        return self._fact(MEASURES)

    @property
    def fact_keyed(self) -> DataFrame:
        """The fact with a synthetic id, which follows from the loan's transaction_id."""
        fact = self._fact((*MEASURES, "transaction_id"))
        return fact.select(synthetic_key("transaction_id").alias("id"), *FACT_KEYS, *MEASURES)

    def _fact(self, measures: tuple[str, ...]) -> DataFrame:
        return resolve_loans(self.loans, self.dims.time_keyed, self.library_key_map, self.book_key_map, self.patron_key_map, measures)


def resolve_loans(
    loans: DataFrame, time: DataFrame, library_map: DataFrame, book_map: DataFrame, patron_map: DataFrame, measures: tuple[str, ...]
) -> DataFrame:
    """Loans resolved to dimension ids; ``time`` has id and date, the maps id_alt and id_dim."""
    return build_fact(
        loans,
        [
            KeyResolution(("transaction_date",), time, ("date",), "id", "t", broadcast=True),
            KeyResolution(("patron_id",), patron_map, ("id_alt",), "id_dim", "patron"),
            KeyResolution(("book_id",), book_map, ("id_alt",), "id_dim", "book"),
            KeyResolution(("library_id",), library_map, ("id_alt",), "id_dim", "lib"),
        ],
        measures,
    ).select(*FACT_KEYS, *measures)


def build_star(src: dict[str, DataFrame]) -> Star:
    """Dimensions, key maps and the distinct loans of one build."""
    return Star(src)


def resolved_keys(src: dict[str, DataFrame], first: str, *others: str) -> DataFrame:
    """The distinct loans whose named keys resolve, without attributes.

    For reports that count per source key before they join attributes, so that text is
    joined to totals and not to loans. ``first``, "book_id" or "patron_id", is the key
    whose join also removes copies of a loan: copies agree in it, so the shuffle for
    that join brings them together.
    """
    known = {
        "book_id": book_rows(src["books"], src["authors"]).where(all_present(BOOK_MATCH)),
        "patron_id": patron_rows(src["patrons"], src["locations"]).where(all_present(PATRON_MATCH)),
        "library_id": library_attributes(src),
    }
    out = loans_together(src["transactions"].where(F.col(first).isNotNull()), (first,), LOAN_KEYS_WITH_BOOK)
    for key in (first, *others):
        out = out.join(known[key].select(key), key)
    return out


def library_attributes(src: dict[str, DataFrame]) -> DataFrame:
    """library_id, library_name, lib_city, lib_state and lib_zip of the libraries to which loans resolve."""
    libs = library_rows(src["library"], src["locations"]).where(all_present(LIBRARY_MATCH))
    return libs.select(
        "library_id",
        "library_name",
        F.col("city").alias("lib_city"),
        F.col("state").alias("lib_state"),
        F.col("zip_code").alias("lib_zip"),
    )


def resolved_loans(src: dict[str, DataFrame]) -> DataFrame:
    """The lending fact with its dimension attributes, for reports (no surrogate ids).

    A loan resolves exactly when its library, book (with author) and patron exist
    with matching locations and all matching attributes are non-null: its own
    dimension row then has those attributes, and the canonical row its key resolves
    to has the same ones. Joining the fact back to its dimensions therefore gives
    these columns; building them directly skips the key assignment. The one attribute
    that is not a matching attribute, the book's rating, is taken from the canonical
    dim_book row: the book with the smallest (book_id, rating) among equal title and
    author.

    Columns: transaction_id, transaction_date, year, month, day, transaction_type,
    costs, duration, patron_id, book_id, library_id, library_name, lib_city,
    lib_state, lib_zip, last_name, patron_city, patron_state, title, author, rating.
    """
    # Copies are told by transaction_id, which spreads evenly, whatever patron or book is popular.
    loans = loans_together(src["transactions"], ("transaction_id",), LOAN_KEYS_WITH_BOOK)
    books = book_rows(src["books"], src["authors"]).where(all_present(BOOK_MATCH))
    canon_rating = books.groupBy(*BOOK_MATCH).agg(
        F.min_by("rating", F.struct("book_id", "rating")).alias("rating")
    )
    books = books.select("book_id", *BOOK_MATCH).join(canon_rating, list(BOOK_MATCH), "left")
    libs = library_attributes(src)
    pats = patron_rows(src["patrons"], src["locations"]).where(all_present(PATRON_MATCH))
    pats = pats.select("patron_id", "last_name", F.col("city").alias("patron_city"), F.col("state").alias("patron_state"))
    # A join that hashes the books or patrons of a task needn't sort, and so hold, its loans.
    books = books if has_few_rows(src["books"]) else books.hint("shuffle_hash")
    pats = pats if has_few_rows(src["patrons"]) else pats.hint("shuffle_hash")
    # Books before libraries: by then the libraries are known to be few, and loans aren't shuffled for them.
    out = loans.join(books, "book_id").join(libs, "library_id").join(pats, "patron_id")
    return out.select(
        "transaction_id",
        "transaction_date",
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
        F.dayofmonth("transaction_date").alias("day"),
        "transaction_type",
        "costs",
        "duration",
        "patron_id",
        "book_id",
        "library_id",
        "library_name",
        "lib_city",
        "lib_state",
        "lib_zip",
        "last_name",
        "patron_city",
        "patron_state",
        "title",
        "author",
        "rating",
    )
