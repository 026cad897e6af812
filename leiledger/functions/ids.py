"""Statement IDs, record version keys and series keys as Column expressions.

Every key is built with ``concat``, so a null part makes the whole key null
instead of silently producing a shorter, wrong key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from leiledger.schemas import OOC


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def hyphenate_md5(hex_col: Column) -> Column:
    """Show a 32-digit hex digest as 8-4-4-4-12 groups."""
    return F.concat_ws(
        "-",
        F.substring(hex_col, 1, 8), F.substring(hex_col, 9, 4), F.substring(hex_col, 13, 4),
        F.substring(hex_col, 17, 4), F.substring(hex_col, 21, 12),
    )


def statement_id(seed, role: str | Column) -> Column:
    """sid(seed, role): MD5 of ``'{seed}-{role}'`` in UUID layout (no version bits set)."""
    role_col = role if isinstance(role, Column) else F.lit(role)
    text = F.concat(_c(seed), F.lit("-"), role_col)
    return F.when(text.isNotNull(), hyphenate_md5(F.md5(text)))


def sid(seed: str, role: str) -> str:
    """The ID that :func:`statement_id` gives, for plain text."""
    h = hashlib.md5(f"{seed}-{role}".encode("utf-8")).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def repeated_void_id(base, times, role: str) -> Column:
    """Apply ``sid(., role)`` ``times`` times to ``base`` (the ID of a chain of voids).

    A void's ID hashes the head it voids, which may itself be a void.  A row goes on
    from the one before it if both belong to one chain, so over rows in series order
    n voids in a row take n hashes.
    """
    def chain(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        start, done, head = None, 0, None
        for bases, counts in batches:
            found = bases.to_numpy(object, copy=True)
            for i in np.flatnonzero(counts.to_numpy(float) > 0):
                if found[i] is None:
                    continue
                if found[i] != start or counts.iat[i] < done:
                    start, done, head = found[i], 0, found[i]
                while done < counts.iat[i]:
                    done, head = done + 1, sid(head, role)
                found[i] = head
            yield pd.Series(found, dtype=object)

    return F.pandas_udf(chain, "string")(_c(base), _c(times))


def reference_hash(ref) -> Column:
    """Hex SHA-256 of an exception reference, or the text 'None' when absent."""
    return F.coalesce(F.sha2(_c(ref), 256), F.lit("None"))


def entity_version_key(lei="LEI", last_update="Registration.LastUpdateDate") -> Column:
    return F.concat(_c(lei), F.lit("_"), _c(last_update))


def relationship_version_key(start="Relationship.StartNode.NodeID",
                             end="Relationship.EndNode.NodeID",
                             rel_type="Relationship.RelationshipType",
                             last_update="Registration.LastUpdateDate") -> Column:
    return F.concat(_c(start), F.lit("_"), _c(end), F.lit("_"), _c(rel_type), F.lit("_"),
                    _c(last_update))


def exception_version_key(lei="LEI", category="ExceptionCategory", reason="ExceptionReason",
                          reference="ExceptionReference", content_date="ContentDate") -> Column:
    return F.concat(_c(lei), F.lit("_"), _c(category), F.lit("_"), _c(reason), F.lit("_"),
                    reference_hash(reference), F.lit("_"), _c(content_date))


def dedup_key(version_key, deleted_at) -> Column:
    """Version key plus the deletion time, so a deletion with an unchanged timestamp is new."""
    return F.when(_c(deleted_at).isNotNull(),
                  F.concat(_c(version_key), F.lit("_"), _c(deleted_at))).otherwise(_c(version_key))


def relationship_series_key(start="Relationship.StartNode.NodeID",
                            end="Relationship.EndNode.NodeID",
                            rel_type="Relationship.RelationshipType") -> Column:
    return F.concat(_c(start), F.lit("_"), _c(end), F.lit("_"), _c(rel_type))


def exception_party_series(lei="LEI", category="ExceptionCategory", reason="ExceptionReason") -> Column:
    return F.concat(_c(lei), F.lit("_"), _c(category), F.lit("_"), _c(reason), F.lit("_entity"))


def exception_edge_series(lei="LEI", category="ExceptionCategory", reason="ExceptionReason") -> Column:
    return F.concat(_c(lei), F.lit("_"), _c(category), F.lit("_"), _c(reason), F.lit("_ownership"))


def exception_slot(lei="LEI", category="ExceptionCategory") -> Column:
    return F.concat(_c(lei), F.lit("_"), _c(category))


def reissued_edge_id(series, subject_id, party_id) -> Column:
    """ID of an edge re-issued with new endpoints."""
    return statement_id(F.concat(_c(series), F.lit("_"), _c(subject_id), F.lit("_"), _c(party_id)), OOC)


def version_key_for(feed: str) -> Column:
    """The version key of a record of ``feed`` in its normalised shape."""
    if feed == "lei":
        return entity_version_key()
    if feed == "rr":
        return relationship_version_key()
    return exception_version_key()


def deleted_at_for(feed: str) -> Column:
    if feed == "lei":
        return F.lit(None).cast("string")
    return F.col("Extension.Deletion.DeletedAt")
