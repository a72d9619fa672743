"""Business rules defined by the sales organization that cannot be derived from the data."""

# Retired CRM IDs mapped to their replacements.
RETIRED_CHANNELS = {484: 941, 944: 934, 955: 934, 1154: 941}
RETIRED_LOCATIONS = {15661: 14265}
RETIRED_COMPANIES = {12: 782}

# Labels for the replacement channels, overriding those in the CRM.
CHANNEL_NAMES = {934: "DIGITAL", 941: "REVISTA"}
CHANNEL_INITIALS = {934: "RCD"}

# A deal in this sales pipeline and step counts as won, even if it is not flagged as won.
WINNING_PIPELINE = 1233
WINNING_STEP = 6865

# The step assigned to lost deals, and its position in the sales pipeline.
LOST_STEP = 61124
LOST_STEP_POSITION = 7

# Sales sheet headers mapped to column names, where they differ by more than case.
SHEET_HEADINGS = {
    "AREA DE NEGÓCIO": "area_negocio",
    "FONTE DE DADOS": "fonte_dados",
    "ID POWER BI": "sale_id",
    "MÊS/ANO": "mes_ano",
    "NEGÓCIO": "negocio",
    "PRAÇA": "praca",
    "REGIÃO": "regiao",
}

# Spreadsheet error value for a formula that references a deleted range.
BROKEN_CELL = "#REF!"

# Labels that identify sales sheet rows as bookkeeping entries rather than sales.
EXCLUDED_REGIONS = ("ESP. CEDIDO",)
EXCLUDED_EXECUTIVES = ("PERFORMANCE", "AJUSTE DE META", "PREFEITURA INTERIOR")
EXCLUDED_PLACES = ("PROGRAMÁTICA",)

# The institutional pipeline, a regex for its spellings in the sheet, and its dedicated seller.
INSTITUTIONAL_PLACE = "INSTITUCIONAL"
INSTITUTIONAL_PATTERN = r"INSTITUC[^\n]"
INSTITUTIONAL_SELLER = 24436

# Deal statuses based on client history.
NEW_CLIENT = "Cliente Novo"
REPEATED_BUSINESS = "Negócio Repetido"
SEASONAL_CLIENT = "Cliente Sazonal"
RECURRING_CLIENT = "Cliente Recorrente"

# Lookback windows for the deal status rules, in months.
CLIENT_LOOKBACK_MONTHS = 18
REPEAT_MONTHS = 2
SEASON_START_MONTHS = 14
SEASON_END_MONTHS = 10

# Organization statuses based on deal outcomes.
ABSENT_CLIENT = "Cliente Ausente"
PROSPECT = "Prospect"
ACTIVE_CLIENT = "Cliente Ativo"

# Lookback window for a single CRM poll.
POLL_MINUTES = 45

# Feed fields mapped to their lowercased CRM response keys, where the names differ.
RESPONSE_KEY_ALIASES = {
    "issendtoadmanager": "issendtogoogleadmanager",
    "user_id": "userid",
}
