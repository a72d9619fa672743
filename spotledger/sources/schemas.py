"""Explicit source schemas. Nothing is inferred; source timestamps arrive as strings."""

from spotledger.datatypes import (
    BIGINT,
    BOOLEAN,
    MONEY,
    STRING,
    TIMESTAMP_NTZ,
    fields,
    array_of,
    struct,
)

_ID = fields(BIGINT, "id")
_NAME = fields(STRING, "name")
_INGESTION_METADATA = struct(
    fields(BIGINT, "record_id"), fields(TIMESTAMP_NTZ, "fetched_at")
)

_CATALOG_ENTRY = struct(_ID, fields(STRING, "name initials"))
_COMPANY = struct(_ID, fields(STRING, "name cnpjcpf"))
_USER = struct(_ID, fields(STRING, "name lastname login cpf"))
_PIPELINE = struct(_ID, fields(STRING, "title"), fields(BOOLEAN, "isactive isdeleted"))
_SEGMENT = struct(
    _ID, fields(STRING, "description"), fields(BOOLEAN, "isactive isdeleted")
)

_PIPELINE_STEP = struct(
    _ID,
    fields(STRING, "title"),
    fields(BIGINT, "sequenceorder goaldeal"),
    fields(MONEY, "goalvalue"),
    fields(BOOLEAN, "isactive isdeleted isplanning"),
)

_PORTFOLIO = struct(
    fields(BIGINT, "id user_id companyid"),
    fields(STRING, "description"),
    fields(BOOLEAN, "isactive"),
    fields(STRING, "startdate enddate lastupdatedate"),
)

_ORGANIZATION = struct(
    _ID,
    fields(STRING, "name corporatename cpf cnpj"),
    fields(BOOLEAN, "isagency"),
    fields(STRING, "stateregistration municipalregistration registerdate"),
    fields(_COMPANY, "company"),
    fields(array_of(_SEGMENT), "segments"),
    fields(array_of(_PORTFOLIO), "customerportfolios"),
    fields(array_of(STRING), "phonenumbers emails"),
)

_DEAL_PRODUCT = struct(
    _ID,
    _NAME,
    fields(BIGINT, "dealproductquantity"),
    fields(MONEY, "dealproducttotalvalue"),
)

_DUE = struct(
    _ID,
    fields(MONEY, "value netvalue"),
    fields(STRING, "duedate paymentdate registerdate lastupdatedate"),
    fields(BIGINT, "userid companyid"),
    fields(_CATALOG_ENTRY, "channel displaylocation"),
)

_ITEM = struct(
    _ID,
    fields(
        MONEY,
        "netvalue grossvalue negotiatedvalue tablevalue unitaryvalue discountpercentage",
    ),
    fields(BIGINT, "quantity"),
    fields(BOOLEAN, "isgroupingproduct iswithoutdelivery"),
    fields(BIGINT, "groupidentifier"),
    fields(STRING, "startdate enddate"),
    fields(struct(_ID, _NAME), "product"),
    fields(_CATALOG_ENTRY, "channel format"),
)

_CLASSIC_ITEM = struct(
    _ITEM,
    fields(BIGINT, "quantitytotal durationseconds"),
    fields(MONEY, "productioncostvalue"),
    fields(BOOLEAN, "isproductioncosttodefine isreapplication"),
    fields(STRING, "distributiontype"),
    fields(_CATALOG_ENTRY, "displaylocation program"),
)

_DIGITAL_ITEM = struct(
    _ITEM,
    fields(MONEY, "nettablevalue totaltablevalue"),
    fields(BOOLEAN, "issponsorship issendtoadmanager"),
    fields(struct(fields(STRING, "name initials")), "geotarget website"),
    fields(struct(_NAME), "device page visibility"),
    fields(
        struct(fields(STRING, "name externalcode calculationstrategy")), "costmethod"
    ),
    fields(struct(_ID, _NAME), "producttouse"),
)

DEAL_FEED = struct(
    _INGESTION_METADATA,
    _ID,
    fields(STRING, "description"),
    fields(MONEY, "netvalue negotiatedvalue agencycommissionpercentage"),
    fields(BIGINT, "activitiesquantity"),
    fields(
        BOOLEAN,
        "islost isdeleted ispending isadvancedproduct hasproductswithquotas iswon",
    ),
    fields(BIGINT, "sequenceorder productsquantity"),
    fields(
        STRING,
        "registerdate startdate enddate windate losedate shelvedate approvaldate",
    ),
    fields(STRING, "conclusiondate conversiondate forecastsalesdate lastupdatedate"),
    fields(_PIPELINE, "pipeline"),
    fields(_PIPELINE_STEP, "pipelinestep"),
    fields(_USER, "registeredbyuser responsibleuser"),
    fields(_COMPANY, "company"),
    fields(
        struct(_ID, fields(STRING, "description"), fields(BOOLEAN, "isactive")),
        "dealtype",
    ),
    fields(struct(_ID, fields(STRING, "name cpf")), "person"),
    fields(_ORGANIZATION, "organization"),
    fields(array_of(_ORGANIZATION), "agencies"),
    fields(array_of(_DEAL_PRODUCT), "products"),
    fields(array_of(_DUE), "dues"),
)

PROPOSAL_FEED = struct(
    _INGESTION_METADATA,
    _ID,
    fields(struct(_ID), "deal executive"),
    fields(BIGINT, "version"),
    fields(STRING, "title description notes rejectionreason"),
    fields(BOOLEAN, "isactive isapproved isrejected isapprovalrequested"),
    fields(MONEY, "tablevalue negotiatedvalue netvalue"),
    fields(MONEY, "discountpercentage averagediscountpercentage"),
    fields(STRING, "registerdate lastupdatedate approvaldate rejectiondate"),
    fields(array_of(_CLASSIC_ITEM), "items"),
    fields(array_of(_DIGITAL_ITEM), "itemsdigital"),
)

ORGANIZATION_FEED = struct(
    _INGESTION_METADATA, _ORGANIZATION, fields(STRING, "notes lastupdatedate")
)

API_LINES = struct(
    fields(BIGINT, "line_id"),
    fields(TIMESTAMP_NTZ, "fetched_at"),
    fields(STRING, "endpoint line"),
)

API_RESPONSES = struct(
    fields(BIGINT, "response_id"),
    fields(TIMESTAMP_NTZ, "fetched_at"),
    fields(STRING, "endpoint body"),
)

SALES_SHEET = struct(
    fields(BIGINT, "row_id"),
    fields(TIMESTAMP_NTZ, "pulled_at"),
    fields(
        STRING,
        "sale_id executivo regiao praca plataforma fonte_dados area_negocio produto",
    ),
    fields(STRING, "negocio origem mes_ano meta realizado porcentagem"),
)

USER_SHEET = struct(
    fields(BIGINT, "row_id"),
    fields(STRING, "user_id name lastname login cpf equipe_id"),
)

RELABEL_RULES = struct(
    fields(BIGINT, "rule_id"),
    fields(STRING, "target pattern plataforma_pattern regiao_pattern replacement"),
)

LOOKUPS = struct(
    fields(BIGINT, "entry_id"),
    fields(STRING, "kind"),
    fields(
        BIGINT, "product_id displaylocation_id channel_id pipeline_id user_id equipe_id"
    ),
    fields(STRING, "name lastname initials login cpf"),
)
