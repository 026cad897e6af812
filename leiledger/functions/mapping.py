"""Column builders that map register fields to statement fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from leiledger.schemas import (BODS_VERSION, CC0_LICENSE, CONSOLIDATION_TYPES, LEI_SCHEME,
                               LEI_SCHEME_NAME, SOURCE_DESCRIPTION)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


@dataclass(frozen=True)
class Publication:
    """Run-level configuration stamped on every statement.

    ``run_date`` is fixed once per run so that a retried run writes the same
    statements.  Publisher and annotation author are the operator's own.
    """

    run_date: str = "2024-02-01"
    publisher_name: str | None = None
    publisher_url: str | None = None
    author_name: str | None = None
    author_uri: str | None = None
    reason_descriptions: tuple[tuple[str, str], ...] = ()  # (family of exception reasons, text)

    @classmethod
    def today(cls, **fields) -> "Publication":
        """A run dated today in Europe/London, fixed when the run starts so a retry keeps it."""
        import datetime as dt
        from zoneinfo import ZoneInfo
        return cls(run_date=dt.datetime.now(ZoneInfo("Europe/London")).date().isoformat(), **fields)


def address(addr) -> Column:
    """``'{FirstAddressLine}, {City}'`` verbatim; null if either part is null."""
    a = _c(addr)
    return F.concat(a.getField("FirstAddressLine"), F.lit(", "), a.getField("City"))


def statement_address(addr, kind: str) -> Column:
    a = _c(addr)
    return F.when(a.isNotNull(), F.struct(
        F.lit(kind).alias("type"), address(a).alias("address"),
        a.getField("Country").alias("country"), a.getField("PostalCode").alias("postCode")))


def statement_addresses(entity="Entity") -> Column:
    """Registered (legal) then business (headquarters) address; other lines are dropped."""
    e = _c(entity)
    return F.filter(F.array(statement_address(e.getField("LegalAddress"), "registered"),
                            statement_address(e.getField("HeadquartersAddress"), "business")),
                    lambda x: x.isNotNull())


def has_registry_id(entity="Entity") -> Column:
    ra = _c(entity).getField("RegistrationAuthority")
    return (ra.getField("RegistrationAuthorityEntityID").isNotNull()
            | ra.getField("RegistrationAuthorityID").isNotNull())


def statement_identifiers(lei="LEI", entity="Entity") -> Column:
    """The LEI, plus the registry identifier when either of its two parts exists."""
    ra = _c(entity).getField("RegistrationAuthority")
    lei_id = F.struct(_c(lei).alias("id"), F.lit(LEI_SCHEME).alias("scheme"),
                      F.lit(LEI_SCHEME_NAME).alias("schemeName"))
    reg_id = F.when(has_registry_id(entity), F.struct(
        ra.getField("RegistrationAuthorityEntityID").alias("id"),
        F.lit(None).cast("string").alias("scheme"),
        ra.getField("RegistrationAuthorityID").alias("schemeName")))
    return F.filter(F.array(lei_id, reg_id), lambda x: x.isNotNull())


def is_verified(sources="Registration.ValidationSources") -> Column:
    return F.coalesce(_c(sources) == F.lit("FULLY_CORROBORATED"), F.lit(False))


def source_types(sources="Registration.ValidationSources") -> Column:
    return F.when(is_verified(sources), F.array(F.lit("officialRegister"), F.lit("verified"))) \
        .otherwise(F.array(F.lit("officialRegister")))


def statement_source(sources="Registration.ValidationSources") -> Column:
    return F.struct(source_types(sources).alias("type"),
                    F.lit(SOURCE_DESCRIPTION).alias("description"))


def interest_start_date(periods="Relationship.RelationshipPeriods") -> Column:
    """Start of the last RELATIONSHIP_PERIOD, else of the last other period, else ''.

    Only periods with both a start date and a type count; 'last' is array order.
    """
    complete = F.filter(_c(periods), lambda p: p["StartDate"].isNotNull() & p["PeriodType"].isNotNull())
    rel = F.filter(complete, lambda p: p["PeriodType"] == F.lit("RELATIONSHIP_PERIOD"))
    other = F.filter(complete, lambda p: p["PeriodType"] != F.lit("RELATIONSHIP_PERIOD"))
    return F.coalesce(F.try_element_at(rel, F.lit(-1)).getField("StartDate"),
                      F.try_element_at(other, F.lit(-1)).getField("StartDate"),
                      F.lit(""))


def exception_interest_level(category="ExceptionCategory") -> Column:
    c = _c(category)
    return (F.when(c == "ULTIMATE_ACCOUNTING_CONSOLIDATION_PARENT", F.lit("indirect"))
            .when(c == "DIRECT_ACCOUNTING_CONSOLIDATION_PARENT", F.lit("direct"))
            .otherwise(F.lit("unknown")))


def relationship_interest_level(rel_type="Relationship.RelationshipType", by_type: bool = False) -> Column:
    """Always 'unknown' by default; ``by_type`` maps ultimate consolidation to indirect, others to direct."""
    if not by_type:
        return F.lit("unknown")
    t = _c(rel_type)
    return (F.when(t == "IS_ULTIMATELY_CONSOLIDATED_BY", F.lit("indirect"))
            .when(t.isin("IS_DIRECTLY_CONSOLIDATED_BY", "IS_INTERNATIONAL_BRANCH_OF",
                         "IS_FUND-MANAGED_BY", "IS_SUBFUND_OF", "IS_FEEDER_TO"), F.lit("direct"))
            .otherwise(F.lit("unknown")))


def parent_category(rel_type="Relationship.RelationshipType") -> Column:
    """Exception category that a consolidation relationship type fills, else null."""
    t = _c(rel_type)
    out = F.lit(None).cast("string")
    for rel, cat in CONSOLIDATION_TYPES.items():
        out = F.when(t == rel, F.lit(cat)).otherwise(out)
    return out


def entity_note(lei="LEI", status="Registration.RegistrationStatus") -> Column:
    return F.concat(F.lit("GLEIF data for this entity - LEI: "), _c(lei),
                    F.lit("; Registration Status: "), _c(status))


def relationship_note(start="Relationship.StartNode.NodeID", end="Relationship.EndNode.NodeID") -> Column:
    return F.concat(F.lit("Describes GLEIF relationship: "), _c(start), F.lit(" is subject, "),
                    _c(end), F.lit(" is interested party"))


def exception_subject(reason, lei) -> Column:
    return F.concat(_c(reason), F.lit(" GLEIF Reporting Exception for "), _c(lei))


def exception_created_note(reason, lei) -> Column:
    return F.concat(F.lit("This statement was created due to a "), exception_subject(reason, lei))


def exception_changed_note(reason, lei) -> Column:
    return F.concat(F.lit("Statement retired due to change in a "), exception_subject(reason, lei))


def exception_replaced_note(reason, lei) -> Column:
    return F.concat(F.lit("Statement series retired due to replacement of a "),
                    exception_subject(reason, lei))


def exception_deleted_note(reason, lei) -> Column:
    return F.concat(F.lit("Statement series retired due to deletion of a "),
                    exception_subject(reason, lei))


UNKNOWN_INTEREST_NOTE = "The nature of this interest is unknown"
RETIRED_NOTE = "GLEIF RegistrationStatus set to RETIRED on this statementDate."
DELETED_NOTE = "GLEIF relationship deleted on this statementDate."


def _name_uri(name: str | None, other: str | None, other_field: str) -> Column:
    """A ``{name, <other_field>}`` struct, or null when neither is configured."""
    if name is None and other is None:
        return F.lit(None).cast(f"struct<name:string,{other_field}:string>")
    return F.struct(F.lit(name).cast("string").alias("name"), F.lit(other).cast("string").alias(other_field))


def annotation(description, pub: Publication, pointer: str = "/") -> Column:
    return F.struct(
        F.lit("commenting").alias("motivation"),
        _c(description).alias("description") if not isinstance(description, str)
        else F.lit(description).alias("description"),
        F.lit(pointer).alias("statementPointerTarget"),
        F.lit(pub.run_date).alias("creationDate"),
        _name_uri(pub.author_name, pub.author_uri, "uri").alias("createdBy"),
    )


def publication_details(pub: Publication) -> Column:
    return F.struct(
        F.lit(pub.run_date).alias("publicationDate"),
        F.lit(BODS_VERSION).alias("bodsVersion"),
        F.lit(CC0_LICENSE).alias("license"),
        _name_uri(pub.publisher_name, pub.publisher_url, "url").alias("publisher"),
    )


def void_publication_details(pub: Publication) -> Column:
    """The short block on voids: date, version and publisher name only."""
    return F.struct(
        F.lit(pub.run_date).alias("publicationDate"),
        F.lit(BODS_VERSION).alias("bodsVersion"),
        F.lit(None).cast("string").alias("license"),
        _name_uri(pub.publisher_name, None, "url").alias("publisher"),
    )
