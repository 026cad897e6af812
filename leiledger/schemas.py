"""Record shapes, statement schema and the code lists the mapping depends on."""

from __future__ import annotations

from pyspark.sql import types as T

FEEDS = ("lei", "rr", "repex")

# Arrival order ranks: feeds in publication order, then file kinds.
FEED_RANK = {"lei": 0, "rr": 1, "repex": 2}
FILE_KIND_RANK = {"full": 0, "IntraDay": 1, "LastDay": 2, "LastWeek": 3, "LastMonth": 4}

# Delta kinds and the number of days after the base time they are published.
DELTA_OFFSET_DAYS = {"LastMonth": 31, "LastWeek": 7, "LastDay": 1}

# Reporting exception categories.
EXCEPTION_CATEGORIES = (
    "DIRECT_ACCOUNTING_CONSOLIDATION_PARENT",
    "ULTIMATE_ACCOUNTING_CONSOLIDATION_PARENT",
)

# Relationship types that correspond to an exception category (and back).
CONSOLIDATION_TYPES = {
    "IS_DIRECTLY_CONSOLIDATED_BY": "DIRECT_ACCOUNTING_CONSOLIDATION_PARENT",
    "IS_ULTIMATELY_CONSOLIDATED_BY": "ULTIMATE_ACCOUNTING_CONSOLIDATION_PARENT",
}

# The ten exception reason codes and the family each one folds into.
REASON_FAMILY = {
    "NO_LEI": "NO_LEI",
    "NATURAL_PERSONS": "NATURAL_PERSONS",
    "NON_CONSOLIDATING": "NON_CONSOLIDATING",
    "NO_KNOWN_PERSON": "NO_KNOWN_PERSON",
    "NON_PUBLIC": "NON_PUBLIC",
    "BINDING_LEGAL_COMMITMENTS": "NON_PUBLIC",
    "LEGAL_OBSTACLES": "NON_PUBLIC",
    "DISCLOSURE_DETRIMENTAL": "NON_PUBLIC",
    "DETRIMENT_NOT_EXCLUDED": "NON_PUBLIC",
    "CONSENT_NOT_OBTAINED": "NON_PUBLIC",
}

# Families whose placeholder party is an unknown person (the others are unknown entities).
PERSON_FAMILIES = ("NATURAL_PERSONS", "NO_KNOWN_PERSON")

UNSPECIFIED_REASON = "interested-party-exempt-from-disclosure"
LEI_SCHEME = "XI-LEI"
LEI_SCHEME_NAME = "Global Legal Entity Identifier Index"
BODS_VERSION = "0.2"
CC0_LICENSE = "https://creativecommons.org/publicdomain/zero/1.0/"
SOURCE_DESCRIPTION = "GLEIF"
OOC = "ownershipOrControlStatement"

# Required fields per feed, as dotted paths into the normalised record.
REQUIRED_FIELDS = {
    "lei": (
        "LEI", "Entity.LegalName", "Entity.LegalJurisdiction",
        "Registration.LastUpdateDate", "Registration.RegistrationStatus",
        "Entity.LegalAddress.FirstAddressLine", "Entity.LegalAddress.City",
        "Entity.LegalAddress.Country",
        "Entity.HeadquartersAddress.FirstAddressLine", "Entity.HeadquartersAddress.City",
        "Entity.HeadquartersAddress.Country",
    ),
    "rr": (
        "Relationship.StartNode.NodeID", "Relationship.EndNode.NodeID",
        "Relationship.RelationshipType", "Registration.LastUpdateDate",
        "Registration.RegistrationStatus", "Registration.ValidationSources",
    ),
    "repex": ("LEI", "ExceptionCategory", "ExceptionReason", "ContentDate"),
}

_ADDRESS = ("FirstAddressLine STRING, AdditionalAddressLine STRING, AddressNumber STRING, "
            "AddressNumberWithinBuilding STRING, MailRouting STRING, City STRING, Region STRING, "
            "Country STRING, PostalCode STRING")
_AUTHORITY = ("ValidationAuthorityID STRING, OtherValidationAuthorityID STRING, "
              "ValidationAuthorityEntityID STRING")

ENTITY_DDL = f"""
LEI STRING,
Entity STRUCT<
  LegalName STRING,
  OtherEntityNames ARRAY<STRUCT<type STRING, OtherEntityName STRING>>,
  TransliteratedOtherEntityNames ARRAY<STRUCT<type STRING, TransliteratedOtherEntityName STRING>>,
  LegalAddress STRUCT<{_ADDRESS}>,
  HeadquartersAddress STRUCT<{_ADDRESS}>,
  OtherAddresses ARRAY<STRUCT<type STRING, {_ADDRESS}>>,
  TransliteratedOtherAddresses ARRAY<STRUCT<type STRING, {_ADDRESS}>>,
  RegistrationAuthority STRUCT<RegistrationAuthorityID STRING, RegistrationAuthorityEntityID STRING,
    OtherRegistrationAuthorityID STRING>,
  LegalJurisdiction STRING, EntityCategory STRING, EntitySubCategory STRING, EntityCreationDate STRING,
  LegalForm STRUCT<EntityLegalFormCode STRING, OtherLegalForm STRING>,
  SuccessorEntity STRUCT<SuccessorLEI STRING, SuccessorEntityName STRING>,
  LegalEntityEvents ARRAY<STRUCT<LegalEntityEventType STRING, LegalEntityEventEffectiveDate STRING,
    LegalEntityEventRecordedDate STRING, ValidationDocuments STRING, ValidationReference STRING,
    AffectedFields ARRAY<STRING>>>,
  EntityStatus STRING>,
Registration STRUCT<
  InitialRegistrationDate STRING, LastUpdateDate STRING, RegistrationStatus STRING, NextRenewalDate STRING,
  ManagingLOU STRING, ValidationSources STRING,
  ValidationAuthority STRUCT<{_AUTHORITY}>,
  OtherValidationAuthorities ARRAY<STRUCT<{_AUTHORITY}>>>
"""

RELATIONSHIP_DDL = f"""
Relationship STRUCT<
  StartNode STRUCT<NodeID STRING, NodeIDType STRING>,
  EndNode STRUCT<NodeID STRING, NodeIDType STRING>,
  RelationshipType STRING,
  RelationshipPeriods ARRAY<STRUCT<StartDate STRING, EndDate STRING, PeriodType STRING>>,
  RelationshipStatus STRING,
  RelationshipQualifiers ARRAY<STRUCT<QualifierDimension STRING, QualifierCategory STRING>>,
  RelationshipQuantifiers ARRAY<STRUCT<MeasurementMethod STRING, QuantifierAmount STRING,
    QuantifierUnits STRING>>>,
Registration STRUCT<
  InitialRegistrationDate STRING, LastUpdateDate STRING, RegistrationStatus STRING, NextRenewalDate STRING,
  ManagingLOU STRING, ValidationSources STRING, ValidationDocuments STRING, ValidationReference STRING,
  ValidationAuthority STRUCT<{_AUTHORITY}>>,
Extension STRUCT<Deletion STRUCT<DeletedAt STRING>>
"""

EXCEPTION_DDL = """
LEI STRING, ExceptionCategory STRING, ExceptionReason STRING, ContentDate STRING,
ExceptionReference STRING, Extension STRUCT<Deletion STRUCT<DeletedAt STRING>>
"""

# The mixed stream carries one record of any kind per message: the union of the
# three shapes, with the two Registration structs merged.
MIXED_RECORD_DDL = f"""
LEI STRING,
Entity STRUCT<
  LegalName STRING,
  OtherEntityNames ARRAY<STRUCT<type STRING, OtherEntityName STRING>>,
  TransliteratedOtherEntityNames ARRAY<STRUCT<type STRING, TransliteratedOtherEntityName STRING>>,
  LegalAddress STRUCT<{_ADDRESS}>,
  HeadquartersAddress STRUCT<{_ADDRESS}>,
  OtherAddresses ARRAY<STRUCT<type STRING, {_ADDRESS}>>,
  TransliteratedOtherAddresses ARRAY<STRUCT<type STRING, {_ADDRESS}>>,
  RegistrationAuthority STRUCT<RegistrationAuthorityID STRING, RegistrationAuthorityEntityID STRING,
    OtherRegistrationAuthorityID STRING>,
  LegalJurisdiction STRING, EntityCategory STRING, EntitySubCategory STRING, EntityCreationDate STRING,
  LegalForm STRUCT<EntityLegalFormCode STRING, OtherLegalForm STRING>,
  SuccessorEntity STRUCT<SuccessorLEI STRING, SuccessorEntityName STRING>,
  LegalEntityEvents ARRAY<STRUCT<LegalEntityEventType STRING, LegalEntityEventEffectiveDate STRING,
    LegalEntityEventRecordedDate STRING, ValidationDocuments STRING, ValidationReference STRING,
    AffectedFields ARRAY<STRING>>>,
  EntityStatus STRING>,
Relationship STRUCT<
  StartNode STRUCT<NodeID STRING, NodeIDType STRING>,
  EndNode STRUCT<NodeID STRING, NodeIDType STRING>,
  RelationshipType STRING,
  RelationshipPeriods ARRAY<STRUCT<StartDate STRING, EndDate STRING, PeriodType STRING>>,
  RelationshipStatus STRING,
  RelationshipQualifiers ARRAY<STRUCT<QualifierDimension STRING, QualifierCategory STRING>>,
  RelationshipQuantifiers ARRAY<STRUCT<MeasurementMethod STRING, QuantifierAmount STRING,
    QuantifierUnits STRING>>>,
Registration STRUCT<
  InitialRegistrationDate STRING, LastUpdateDate STRING, RegistrationStatus STRING, NextRenewalDate STRING,
  ManagingLOU STRING, ValidationSources STRING, ValidationDocuments STRING, ValidationReference STRING,
  ValidationAuthority STRUCT<{_AUTHORITY}>,
  OtherValidationAuthorities ARRAY<STRUCT<{_AUTHORITY}>>>,
ExceptionCategory STRING, ExceptionReason STRING, ExceptionReference STRING, ContentDate STRING,
Extension STRUCT<Deletion STRUCT<DeletedAt STRING>>
"""

STATEMENT_DDL = """
statementID STRING, statementType STRING, statementDate STRING, isComponent BOOLEAN,
entityType STRING, personType STRING, name STRING, foundingDate STRING,
incorporatedInJurisdiction STRUCT<name STRING, code STRING>,
identifiers ARRAY<STRUCT<id STRING, scheme STRING, schemeName STRING>>,
addresses ARRAY<STRUCT<type STRING, address STRING, country STRING, postCode STRING>>,
unspecifiedEntityDetails STRUCT<reason STRING, description STRING>,
unspecifiedPersonDetails STRUCT<reason STRING, description STRING>,
subject STRUCT<describedByEntityStatement STRING>,
interestedParty STRUCT<describedByEntityStatement STRING, describedByPersonStatement STRING,
  unspecified STRUCT<reason STRING>>,
interests ARRAY<STRUCT<type STRING, interestLevel STRING, beneficialOwnershipOrControl BOOLEAN,
  startDate STRING, details STRING>>,
annotations ARRAY<STRUCT<motivation STRING, description STRING, statementPointerTarget STRING,
  creationDate STRING, createdBy STRUCT<name STRING, uri STRING>>>,
publicationDetails STRUCT<publicationDate STRING, bodsVersion STRING, license STRING,
  publisher STRUCT<name STRING, url STRING>>,
source STRUCT<type ARRAY<STRING>, description STRING>,
replacesStatements ARRAY<STRING>
"""


def ddl_schema(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType."""
    return T._parse_datatype_string(f"struct<{' '.join(ddl.split())}>")


def declared_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """All object-key paths of a record shape; array elements add no path step."""
    out: list[str] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        out.append(path)
        inner = field.dataType
        while isinstance(inner, T.ArrayType):
            inner = inner.elementType
        if isinstance(inner, T.StructType):
            out.extend(declared_paths(inner, path + "."))
    return out
