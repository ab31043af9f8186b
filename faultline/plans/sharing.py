"""A copy of the error documents for outsiders, with people and client addresses under aliases.

An alias is a keyed digest of the value: the same value has the same alias in every document
and every task, without a table of aliases, and nobody can compute it without the secret.
"""

from __future__ import annotations

import hmac
import json
import re
import secrets
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from faultline.operators.documents import document_texts
from faultline.session import scratch_path
from faultline.sinks.files import replace_staged
from faultline.sources.tables import error_files

# Python workers get this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARED = "source_file string, doc_index int, document string, replaced long"
PERSON_FIELDS = ("Identifier", "FirstName", "FullName", "Email")
#: A JSON text in quotes, and the colon after it if it is a key.
QUOTED = re.compile(r'"(?:[^"\\]++|\\.)*+"(\s*+:)?+', re.DOTALL)


def personal_values(document: dict) -> set[str]:
    """The client addresses and the names, ids and e-mail addresses of people in a document."""
    request = document.get("Request")
    addresses = request.get("IpAddress") if isinstance(request, dict) else None
    found = addresses.split(",") if isinstance(addresses, str) else []
    for person in (document.get("User"), document.get("Context")):
        if isinstance(person, dict):
            found += [person[f] for f in PERSON_FIELDS if isinstance(person.get(f), str)]
    return {value.strip() for value in found} - {""}


def alias_of(value: str, secret: str) -> str:
    """The alias of a value under a secret."""
    return "alias" + hmac.digest(secret.encode(), value.encode("utf-8", "surrogatepass"), "sha256").hex()[:32]


def with_aliases(text: str, alias: Callable[[str], str]) -> tuple[str, int]:
    """A document's JSON text with aliases for its personal values, and how many were put in.

    Values are replaced wherever they stand in a text value, unless a letter or digit adjoins
    them; of overlapping ones the leftmost, then the longest.  All else stays as written.
    """
    # Numbers do not matter here, and reading them as floats bears any length.
    values = personal_values(json.loads(text, strict=False, parse_int=float))
    if not values:
        return text, 0
    longest_first = "|".join(map(re.escape, sorted(values, key=len, reverse=True)))
    own = re.compile(rf"(?<![^\W_])(?:{longest_first})(?![^\W_])")
    replaced = 0

    def rewrite(quoted: re.Match) -> str:
        nonlocal replaced
        if quoted[1]:
            return quoted[0]
        changed, count = own.subn(lambda m: alias(m[0]), json.loads(quoted[0], strict=False))
        replaced += count
        return json.dumps(changed) if count else quoted[0]

    return QUOTED.sub(rewrite, text), replaced


def share_documents(texts: DataFrame, secret: str) -> DataFrame:
    """``source_file, doc_index, document, replaced`` for documents given as JSON ``text``."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = [with_aliases(text, lambda value: alias_of(value, secret)) for text in batch["text"]]
            yield batch[["source_file", "doc_index"]].assign(
                document=[document for document, _ in shared], replaced=[count for _, count in shared]
            )

    return texts.select("source_file", "doc_index", "text").mapInPandas(each, SHARED)


def error_share_copy(
    spark: SparkSession, root: str, secret: str | None = None, output: str | None = None
) -> DataFrame:
    """Write the shared copy of all error documents to ``output``; returns it read back.

    Copies made with one secret have the same aliases; by default each copy has its own.
    """
    output = output or scratch_path(spark, "shared-errors")
    copy = share_documents(document_texts(error_files(spark, root)), secret or secrets.token_hex(32))
    replace_staged(copy, output)
    return spark.read.schema(SHARED).parquet(output)
