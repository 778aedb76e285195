"""Bill hashing.

The conditional hash gives every order a ``hashed_bill``:

* even order id: MD5 applied once per capital ``A`` (U+0041) in the original
  bill, each round hashing the previous round's 32 lowercase hex digits; a
  bill without ``A`` is returned unchanged;
* odd order id (negative ids included): lowercase hex SHA-256 of the bill;
* null bill: null.

All hashes are over UTF-8 bytes, exactly as stored.  The native version below
runs inside the JVM; :func:`make_bill_hash_udf` is the same function as an
Arrow-batched Python UDF for callers that need a registered SQL function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_char(text: Column, ch: str = "A") -> Column:
    """Case-sensitive number of occurrences of one character in ``text``.

    Null text gives null; empty text gives 0.  No normalisation, so only the
    exact code point counts.
    """
    if len(ch) != 1:
        raise ValueError("count_char counts a single character")
    return (F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))).cast("int")


def iterated_md5(text: Column, rounds: Column) -> Column:
    """``text`` after ``rounds`` rounds of hex MD5; zero rounds return it unchanged.

    ``array_repeat`` (not ``sequence``) builds the loop, because
    ``sequence(1, 0)`` counts down and would run two rounds.
    """
    return F.aggregate(F.array_repeat(F.lit(0), rounds), text, lambda acc, _: F.md5(acc))


def md5_chain(text: Column) -> Column:
    """MD5 repeated once per capital ``A`` of the original text.  Most texts
    have no ``A``; they skip the loop and come back unchanged."""
    rounds = count_char(text, "A")
    return F.when(rounds == 0, text).otherwise(iterated_md5(text, rounds))


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def hashed_bill(order_id: Column, text: Column) -> Column:
    """The conditional bill hash, evaluated natively in the JVM."""
    return (
        F.when(text.isNull() | order_id.isNull(), F.lit(None).cast("string"))
        .when(order_id % 2 == 0, md5_chain(text))
        .otherwise(sha256_hex(text))
    )


def make_bill_hash_udf():
    """The conditional bill hash as an Arrow-batched Python UDF of
    (order_id, bill_raw_text) returning a string.

    Rows travel to the Python worker in Arrow batches and arrive as plain
    Python ints and strings, so large order ids keep their exact parity.  The
    body only uses the standard library, so workers can run it without this
    package on their path.
    """
    from pyspark.sql.functions import udf

    def hash_bill(order_id, text):
        import hashlib

        if order_id is None or text is None:
            return None
        if order_id % 2 == 0:
            h = text
            for _ in range(text.count("A")):
                h = hashlib.md5(h.encode("utf-8")).hexdigest()
            return h
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    return udf(hash_bill, "string", useArrow=True)
