"""Finding the registered customer behind a guest's mistyped name and address.

Two texts at most two edits apart share one of three pieces unchanged: the pieces divide a
customer's text, and two edits spoil two of them at most. How far such a piece can have moved
follows from its place and the texts' lengths, which leaves few substrings to look up. A
candidate must share a piece of the name and one of the address, so common surnames or towns
alone bring nobody together. Many people of one surname live in one town, so candidates must
also have nearly the same pairs of letters in their addresses before they are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.conform import conform

_c = F.col
MOST_EDITS = 2
# Where texts are cut, in sixths. A few characters at the ends of an address, the house number and
# the postcode, tell more apart than the street and town between them.
NAME_CUTS, ADDRESS_CUTS = (2, 4), (1, 5)


def plain(text: Column) -> Column:
    """Lower case, with single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _piece(length: Column, number: int, cuts: tuple[int, int]) -> tuple[Column, Column]:
    """Start (from 0) and size of a piece of a text of that length."""
    bounds = [F.lit(0), *[F.floor(length * cut / 6) for cut in cuts], length]
    return bounds[number].cast("int"), (bounds[number + 1] - bounds[number]).cast("int")


def _pieces(text: Column, cuts: tuple[int, int]) -> Column:
    """Keys of the three pieces of a registered text."""
    keys = []
    for number in range(MOST_EDITS + 1):
        start, size = _piece(F.length(text), number, cuts)
        keys.append(F.xxhash64(F.lit(number), F.substring(text, start + 1, size)))
    return F.array(*keys)


def _lookups(text: Column, cuts: tuple[int, int]) -> Column:
    """Keys under which a typed text finds every registered one within two edits.

    The first unspoilt piece has as many edits before it as pieces, and the other edits after it,
    so it has moved by at most that many places, seen from either end."""
    keys = []
    for longer in range(-MOST_EDITS, MOST_EDITS + 1):
        length = F.length(text) - longer
        for number in range(MOST_EDITS + 1):
            start, size = _piece(length, number, cuts)
            for moved in range(-number, number + 1):
                if abs(moved - longer) <= MOST_EDITS - number:
                    at = start + moved
                    inside = (length >= 0) & (at >= 0) & (at + size <= F.length(text))
                    keys.append(F.when(inside, F.xxhash64(F.lit(number), F.substring(text, at + 1, size))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def letter_pairs(text: Column) -> Column:
    """64 bits, each telling whether an odd number of the text's pairs of neighbouring letters fall
    on it. An edit removes or adds at most four pairs, and so changes at most four bits."""
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1))), F.lit(0).cast("long"), lambda bits, at: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(F.substring(text, at, F.lit(2))), F.lit(64)).cast("int"))))


def guest_customer_matches(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every distinct guest contact with the closest customer whose name and address are each at
    most two edits away, ties by smallest id. Without one, ``customer_id`` and ``edits`` are null."""
    typed = contacts.select("contact_id", "contact_name", "postal_address").distinct().withColumns(
        {"name": plain(_c("contact_name")), "address": plain(_c("postal_address"))}).withColumn(
        "contact", F.struct("contact_id", F.xxhash64("contact_name", "postal_address").alias("typed"))).withColumn("asks", F.xxhash64("contact"))
    known = customers.select("customer_id", plain(_c("customer_name")).alias("known_name"), plain(_c("shipping_address")).alias("known_address")) \
        .filter("known_name is not null and known_address is not null").withColumn("offers", F.xxhash64("customer_id"))

    def keyed(df: DataFrame, who: str, address: str, addresses: Column, names: Column) -> DataFrame:
        # Every row becomes many, so rows are spread over all tasks first, however few they are.
        spread = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), who)
        return spread.select(who, letter_pairs(_c(address)).alias(f"{who}_pairs"), names.alias("names"), F.explode(addresses).alias("address_key")).select(
            who, f"{who}_pairs", F.explode(F.transform("names", lambda name: F.xxhash64("address_key", name))).alias("key"))

    asked = keyed(typed.filter("name is not null and address is not null"), "asks", "address",
                  _lookups(_c("address"), ADDRESS_CUTS), _lookups(_c("name"), NAME_CUTS))
    offered = keyed(known, "offers", "known_address", _pieces(_c("known_address"), ADDRESS_CUTS), _pieces(_c("known_name"), NAME_CUTS))
    # Both sides hold many times the rows that Spark can foresee, so neither may be broadcast.
    alike = F.bit_count(_c("asks_pairs").bitwiseXOR(_c("offers_pairs"))) <= 4 * MOST_EDITS
    pairs = asked.join(offered.hint("merge"), "key").filter(alike).select("asks", "offers").distinct()
    edits = [F.levenshtein(_c(a), _c(b), MOST_EDITS) for a, b in (("name", "known_name"), ("address", "known_address"))]
    best = (pairs.join(typed, "asks").join(known, "offers").withColumns({"name_edits": edits[0], "address_edits": edits[1]})
            .filter("name_edits >= 0 and address_edits >= 0").groupBy("contact")
            .agg(F.min(F.struct((_c("name_edits") + _c("address_edits")).alias("edits"), "customer_id")).alias("best")))
    return conform(typed.join(best, "contact", "left").select("*", "best.*"),
                   "contact_id BIGINT, contact_name STRING, postal_address STRING, customer_id STRING, edits INT")
