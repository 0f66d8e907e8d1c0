"""Column names of the raw and staged birth layers."""

# The 34 fields of a delivered registry file, in their usual header order.
RAW_FIELDS = (
    "contador", "dtnasc", "horanasc", "sexo", "peso", "idademae", "parto", "uf",
    "codmunres", "munres", "codmunnasc", "munnasc", "codestab", "locnasc",
    "escmae", "estcivmae", "racacormae", "qtdgestant", "qtdpartnor", "qtdpartces",
    "consprenat", "semagestac", "gestacao", "apgar1", "apgar5", "gravidez",
    "tprobson", "sttrabpart", "tpapresent", "stcesparto", "idanomal", "codanomal",
    "dtcadastro", "dtrecebim",
)

# Load metadata carried beside the raw fields.
LOAD_FIELDS = ("source_file", "loaded_at")

# The canonical staged schema, in output order.
STAGED_COLUMNS = (
    "id_nascimento", "data_nascimento", "idade_mae", "sexo", "peso", "parto",
    "tipo_parto", "codmunres", "munres", "uf", "cod_municipio_nasc",
    "municipio_nasc", "codigo_estabelecimento", "escmae", "estcivmae",
    "racacormae", "qtdgestant", "qtdpartnor", "qtdpartces", "consultas_prenatal",
    "semanas_gestacao", "cod_gestacao", "gravidez", "tprobson", "tpapresent",
    "sttrabpart", "stcesparto", "idanomal", "apgar1", "apgar5", "dw_criado_em",
)

# Staged columns that describe the birth itself (everything but the audit stamp).
RECORD_COLUMNS = tuple(c for c in STAGED_COLUMNS if c != "dw_criado_em")

# Columns of one de-duplicated birth: the record plus when it was loaded.
LATEST_COLUMNS = RECORD_COLUMNS + ("loaded_at",)

# The 27 two-letter states of residence.
STATES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG",
    "PA", "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE",
    "TO",
)
