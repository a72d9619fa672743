"""Warehouse table definitions. Table names match those that the dashboards query."""

from spotledger.datatypes import (
    BIGINT,
    DATE,
    DOUBLE,
    BOOLEAN,
    MONEY,
    STRING,
    TIMESTAMP_NTZ,
    fields,
    struct,
)
from spotledger.storage.warehouse import Table

TEAMS = Table("teams", struct(fields(BIGINT, "equipe_id"), fields(STRING, "name")))

USERS = Table(
    "users",
    struct(
        fields(BIGINT, "user_id"),
        fields(STRING, "cpf name login lastname"),
        fields(BIGINT, "equipe_id"),
    ),
)

COMPANIES = Table(
    "company", struct(fields(BIGINT, "company_id"), fields(STRING, "name cnpjcpf"))
)

PERSONS = Table(
    "person", struct(fields(BIGINT, "person_id"), fields(STRING, "name cpf"))
)

DEAL_TYPES = Table(
    "dealtype",
    struct(
        fields(BIGINT, "dealtype_id"),
        fields(STRING, "description"),
        fields(BOOLEAN, "isactive"),
    ),
)

PIPELINES = Table(
    "pipeline",
    struct(
        fields(BIGINT, "pipeline_id"),
        fields(STRING, "title"),
        fields(BOOLEAN, "isactive isdeleted"),
    ),
)

PIPELINE_STEPS = Table(
    "pipelinestep",
    struct(
        fields(BIGINT, "pipelinestep_id"),
        fields(STRING, "title"),
        fields(BIGINT, "sequenceorder goaldeal"),
        fields(MONEY, "goalvalue"),
        fields(BOOLEAN, "isactive isdeleted isplanning"),
    ),
)

CHANNELS = Table(
    "channels",
    struct(
        fields(BIGINT, "channel_id"), fields(STRING, "channel_name channel_initials")
    ),
)

# Product and location channels are assigned manually; no source feed provides them.
PRODUCTS = Table(
    "products",
    struct(
        fields(BIGINT, "product_id"),
        fields(STRING, "name"),
        fields(BIGINT, "channel_id"),
    ),
)

LOCATIONS = Table(
    "displaylocations",
    struct(
        fields(BIGINT, "displaylocation_id"),
        fields(STRING, "name initials"),
        fields(BIGINT, "channel_id"),
    ),
)

FORMATS = Table(
    "formats", struct(fields(BIGINT, "format_id"), fields(STRING, "name initials"))
)

PROGRAMS = Table(
    "programs", struct(fields(BIGINT, "program_id"), fields(STRING, "name initials"))
)

SEGMENTS = Table(
    "segments",
    struct(
        fields(BIGINT, "segment_id"),
        fields(STRING, "description"),
        fields(BOOLEAN, "isactive isdeleted"),
    ),
)

PORTFOLIOS = Table(
    "portfolio",
    struct(
        fields(BIGINT, "portfolio_id user_id company_id"),
        fields(STRING, "description"),
        fields(BOOLEAN, "isactive"),
        fields(TIMESTAMP_NTZ, "startdate enddate lastupdatedate"),
        fields(DATE, "atualizacao_data"),
    ),
)

ORGANIZATION_SCHEMA = struct(
    fields(BIGINT, "organization_id"),
    fields(STRING, "name corporatename cpf cnpj"),
    fields(BOOLEAN, "isagency"),
    fields(STRING, "stateregistration municipalregistration"),
    fields(TIMESTAMP_NTZ, "registerdate"),
    fields(BIGINT, "company_id segment_id portfolio_id"),
)

DEAL_SCHEMA = struct(
    fields(BIGINT, "main_id pipeline_id pipelinestep_id creatoruser_id responsible_id"),
    fields(BIGINT, "organization_id product_id dealtype_id agencies_id"),
    fields(STRING, "description"),
    fields(MONEY, "netvalue negotiatedvalue agencycommissionpercentage"),
    fields(BIGINT, "activitiesquantity"),
    fields(
        BOOLEAN,
        "islost isdeleted ispending isadvancedproduct hasproductswithquotas iswon",
    ),
    fields(BIGINT, "sequenceorder productquantity"),
    fields(
        TIMESTAMP_NTZ,
        "registerdate startdate enddate windate losedate shelvedate approvaldate",
    ),
    fields(
        TIMESTAMP_NTZ, "conclusiondate conversiondate forecastsalesdate lastupdatedate"
    ),
    fields(DATE, "criacao_data"),
)

# Both tables hold the CRM source columns plus a derived status column.
ORGANIZATIONS = Table(
    "organization", struct(ORGANIZATION_SCHEMA, fields(STRING, "organization_status"))
)
DEALS = Table("deals", struct(DEAL_SCHEMA, fields(STRING, "deal_status")))

DUES = Table(
    "dues",
    struct(
        fields(BIGINT, "dues_id main_id"),
        fields(MONEY, "value netvalue"),
        fields(BIGINT, "user_id company_id channel_id displaylocation_id"),
        fields(DATE, "duedate paymentdate"),
        fields(TIMESTAMP_NTZ, "registerdate lastupdatedate"),
    ),
)

PROPOSALS = Table(
    "proposals",
    struct(
        fields(BIGINT, "proposal_id main_id executive_id version"),
        fields(STRING, "title description notes rejectionreason"),
        fields(BOOLEAN, "isactive isapproved isrejected isapprovalrequested"),
        fields(MONEY, "tablevalue negotiatedvalue netvalue"),
        fields(MONEY, "discountpercentage averagediscountpercentage"),
        fields(TIMESTAMP_NTZ, "registerdate lastupdatedate approvaldate rejectiondate"),
    ),
)

ITEMS = Table(
    "proposal_items",
    struct(
        fields(
            BIGINT,
            "item_id proposal_id main_id product_id channel_id displaylocation_id",
        ),
        fields(BIGINT, "program_id format_id"),
        fields(MONEY, "netvalue grossvalue negotiatedvalue tablevalue unitaryvalue"),
        fields(MONEY, "discountpercentage"),
        fields(BIGINT, "quantity"),
        fields(BOOLEAN, "isgroupingproduct iswithoutdelivery"),
        fields(BIGINT, "groupidentifier"),
        fields(TIMESTAMP_NTZ, "startdate enddate"),
        fields(BIGINT, "quantitytotal durationseconds"),
        fields(MONEY, "productioncostvalue"),
        fields(BOOLEAN, "isproductioncosttodefine isreapplication"),
        fields(STRING, "distributiontype"),
        fields(MONEY, "nettablevalue totaltablevalue"),
        fields(BOOLEAN, "issponsorship issendtoadmanager"),
        fields(
            STRING,
            "website_name website_initials device_name page_name visibility_name",
        ),
        fields(
            STRING,
            "costmethod_name costmethod_externalcode costmethod_calculationstrategy",
        ),
        fields(BIGINT, "producttouse_id"),
        fields(STRING, "producttouse_name"),
    ),
)

STEP_HISTORY = Table(
    "historico",
    struct(
        fields(BIGINT, "id main_id pipeline_id pipelinestep_id company_id"),
        fields(DOUBLE, "value"),
        fields(TIMESTAMP_NTZ, "enterdate"),
    ),
)

ACTIVITY_TYPES = Table(
    "activity_type", struct(fields(BIGINT, "type_id"), fields(STRING, "description"))
)

ACTIVITIES = Table(
    "activities",
    struct(
        fields(
            BIGINT,
            "activity_id main_id organization_id person_id company_id user_id type_id",
        ),
        fields(TIMESTAMP_NTZ, "startdate enddate donedate"),
        fields(BOOLEAN, "isdone isallday"),
        fields(STRING, "title notes"),
        fields(TIMESTAMP_NTZ, "checkin_date"),
        fields(DOUBLE, "checkin_latitude checkin_longitude"),
    ),
)

SALES = Table(
    "sales",
    struct(
        fields(STRING, "sale_id regiao area_negocio produto"),
        fields(MONEY, "meta realizado"),
        fields(STRING, "porcentagem mes_ano origem negocio fonte_dados"),
        fields(BIGINT, "user_id channel_id pipeline_id"),
    ),
)

# One row per installment, channel and location. An installment's rows are always replaced together.
BASKET = Table(
    "basket",
    struct(
        fields(BIGINT, "dues_id main_id user_id"),
        fields(DATE, "duedate"),
        fields(BIGINT, "channel_id displaylocation_id"),
        fields(DOUBLE, "basket_value"),
        fields(STRING, "basket_id"),
    ),
)
