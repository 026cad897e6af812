"""BODS v0.2 statement bodies as one struct column with a fixed schema.

Every kind of statement (registered entity, relationship edge, exception
party and edge, voids and re-issued edges) is built by :func:`statement`,
which fills the fields a kind does not have with typed nulls, so all of them
union into one column.  ``to_json`` leaves null fields out, which gives each
kind exactly its own fields when written as JSON lines.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leiledger.functions import mapping
from leiledger.functions.mapping import Publication
from leiledger.schemas import OOC, STATEMENT_DDL, UNSPECIFIED_REASON, ddl_schema


@cache
def statement_schema() -> T.StructType:
    return ddl_schema(STATEMENT_DDL)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def statement(**fields: Column) -> Column:
    """A statement struct: the given fields, typed nulls for the rest, in schema order."""
    parts = []
    for f in statement_schema().fields:
        value = fields.pop(f.name, None)
        value = F.lit(None) if value is None else value
        parts.append(value.cast(f.dataType).alias(f.name))
    if fields:
        raise ValueError(f"not statement fields: {sorted(fields)}")
    return F.struct(*parts)


def _annotations(pub: Publication, *notes) -> Column:
    items = []
    for note in notes:
        text, pointer = note if isinstance(note, tuple) else (note, "/")
        items.append(mapping.annotation(text if not isinstance(text, str) else F.lit(text), pub, pointer))
    return F.array(*items)


def entity_body(pub: Publication, statement_id: Column, jurisdiction_name: Column,
                replaces: Column) -> Column:
    """Registered-entity statement of an entity record (columns LEI, Entity, Registration)."""
    return statement(
        statementID=statement_id, statementType=F.lit("entityStatement"),
        statementDate=F.substring("Registration.LastUpdateDate", 1, 10),
        entityType=F.lit("registeredEntity"), name=F.col("Entity.LegalName"),
        foundingDate=F.col("Entity.EntityCreationDate"),
        incorporatedInJurisdiction=F.struct(jurisdiction_name.alias("name"),
                                            F.col("Entity.LegalJurisdiction").alias("code")),
        identifiers=mapping.statement_identifiers("LEI", "Entity"),
        addresses=mapping.statement_addresses("Entity"),
        annotations=_annotations(pub, mapping.entity_note()),
        publicationDetails=mapping.publication_details(pub),
        source=mapping.statement_source(),
        replacesStatements=_replaces(replaces))


def _replaces(target: Column) -> Column:
    return F.when(target.isNotNull(), F.array(target))


def _interest(level: Column, start_date: Column | None, details: Column) -> Column:
    return F.array(F.struct(
        F.lit("other-influence-or-control").alias("type"), level.alias("interestLevel"),
        F.lit(False).alias("beneficialOwnershipOrControl"),
        (start_date if start_date is not None else F.lit(None).cast("string")).alias("startDate"),
        details.alias("details")))


def edge_body(pub: Publication, statement_id: Column, subject_id: Column, party_id: Column,
              replaces: Column, interest_start: Column) -> Column:
    """Ownership-or-control edge of a relationship record (columns Relationship, Registration)."""
    return statement(
        statementID=statement_id, statementType=F.lit(OOC),
        statementDate=F.substring("Registration.LastUpdateDate", 1, 10),
        subject=F.struct(subject_id.alias("describedByEntityStatement")),
        interestedParty=F.struct(party_id.alias("describedByEntityStatement"),
                                 F.lit(None).cast("string").alias("describedByPersonStatement"),
                                 F.lit(None).cast("struct<reason:string>").alias("unspecified")),
        interests=_interest(mapping.relationship_interest_level(), interest_start,
                            F.concat(F.lit("LEI RelationshipType: "), F.col("Relationship.RelationshipType"))),
        annotations=_annotations(pub, mapping.relationship_note()),
        publicationDetails=mapping.publication_details(pub),
        source=mapping.statement_source(),
        replacesStatements=_replaces(replaces))


def _family_description(pub: Publication, family: Column) -> Column:
    """The run's own text for a family of reasons, else one that names the reason."""
    plain = F.concat(F.lit("No parent is reported. Exception reason: "), family, F.lit("."))
    own = [F.lit(x) for pair in pub.reason_descriptions for x in pair]
    return F.coalesce(F.try_element_at(F.create_map(*own), family), plain) if own else plain


def exception_party_body(pub: Publication, statement_id: Column, family: Column, is_person: Column,
                         reason: Column, reference: Column, lei: Column, content_date: Column) -> Column:
    """Placeholder unknown entity or unknown person standing for an exception's missing parent."""
    description = F.concat(_family_description(pub, family),
                           F.when(reference.isNotNull(),
                                  F.concat(F.lit(" ExemptionReference provided: "), reference))
                           .otherwise(F.lit("")))
    details = F.struct(F.lit(UNSPECIFIED_REASON).alias("reason"), description.alias("description"))
    return statement(
        statementID=statement_id,
        statementType=F.when(is_person, F.lit("personStatement")).otherwise(F.lit("entityStatement")),
        statementDate=F.substring(content_date, 1, 10),
        entityType=F.when(~is_person, F.lit("unknownEntity")),
        personType=F.when(is_person, F.lit("unknownPerson")),
        unspecifiedEntityDetails=F.when(~is_person, details),
        unspecifiedPersonDetails=F.when(is_person, details),
        annotations=_annotations(pub, mapping.exception_created_note(reason, lei)),
        publicationDetails=mapping.publication_details(pub),
        source=F.struct(F.array(F.lit("officialRegister")).alias("type"),
                        F.lit("GLEIF").alias("description")))


def exception_edge_body(pub: Publication, statement_id: Column, subject_id: Column, party_id: Column,
                        is_person: Column, category: Column, reason: Column, lei: Column,
                        content_date: Column, replaces: Column) -> Column:
    """Edge from the reporting entity to its placeholder party."""
    return statement(
        statementID=statement_id, statementType=F.lit(OOC),
        statementDate=F.substring(content_date, 1, 10),
        subject=F.struct(subject_id.alias("describedByEntityStatement")),
        interestedParty=F.struct(
            F.when(~is_person, party_id).alias("describedByEntityStatement"),
            F.when(is_person, party_id).alias("describedByPersonStatement"),
            F.lit(None).cast("struct<reason:string>").alias("unspecified")),
        interests=_interest(mapping.exception_interest_level(category), None,
                            F.lit("A controlling interest.")),
        annotations=_annotations(pub, (F.lit(mapping.UNKNOWN_INTEREST_NOTE), "/interests/0/type"),
                                 mapping.exception_created_note(reason, lei)),
        publicationDetails=mapping.publication_details(pub),
        source=F.struct(F.array(F.lit("officialRegister")).alias("type"),
                        F.lit("GLEIF").alias("description")),
        replacesStatements=_replaces(replaces))


def party_void_body(pub: Publication, statement_id: Column, target: Column, void_date: Column,
                    statement_type: Column, entity_type: Column, note: Column) -> Column:
    """Tombstone of an entity or person statement."""
    is_person = statement_type == F.lit("personStatement")
    return statement(
        statementID=statement_id, statementType=statement_type, statementDate=void_date,
        isComponent=F.lit(False),
        entityType=F.when(~is_person, entity_type), personType=F.when(is_person, F.lit("unknownPerson")),
        annotations=_annotations(pub, note),
        publicationDetails=mapping.void_publication_details(pub),
        replacesStatements=F.array(target))


def edge_void_body(pub: Publication, statement_id: Column, target: Column, void_date: Column,
                   notes: list[Column]) -> Column:
    """Tombstone of an ownership-or-control edge: empty endpoints and no interests."""
    return statement(
        statementID=statement_id, statementType=F.lit(OOC), statementDate=void_date,
        isComponent=F.lit(False),
        subject=F.struct(F.lit("").alias("describedByEntityStatement")),
        interestedParty=F.struct(F.lit("").alias("describedByEntityStatement"),
                                 F.lit(None).cast("string").alias("describedByPersonStatement"),
                                 F.lit(None).cast("struct<reason:string>").alias("unspecified")),
        annotations=_annotations(pub, *notes),
        publicationDetails=mapping.void_publication_details(pub),
        replacesStatements=F.array(target))
