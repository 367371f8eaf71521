"""Table specifications of the company registry.

One spec per record layout drives the raw schema, the cleaning of every
column, the quarantine rules and the merge key.  Column names, widths and
labels are data of the public registry and are kept in its own language.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Metadata columns carried by every raw registry row.
ROW_META = ("snapshot", "source_file", "row_no")


@dataclass(frozen=True)
class TableSpec:
    """Layout and curated rules of one registry group."""

    group: str                      # archive group name, e.g. "Empresas"
    table: str                      # curated table name, e.g. "empresas"
    raw_columns: tuple[str, ...]    # columns in file order
    widths: dict[str, int] = field(default_factory=dict)
    dates: tuple[str, ...] = ()
    decimals: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    keyed_by_company: bool = True   # subject to the missing-key split

    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType()) for c in self.raw_columns])


EMPRESAS = TableSpec(
    group="Empresas",
    table="empresas",
    raw_columns=(
        "cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
        "capital_social", "porte_empresa", "ente_federativo_responsavel",
    ),
    widths={
        "cnpj_basico": 8, "razao_social": 150, "natureza_juridica": 4,
        "qualificacao_responsavel": 2, "porte_empresa": 2, "ente_federativo_responsavel": 50,
    },
    decimals=("capital_social",),
    key=("cnpj_basico",),
)

ESTABELECIMENTOS = TableSpec(
    group="Estabelecimentos",
    table="estabelecimentos",
    raw_columns=(
        "cnpj_basico", "cnpj_ordem", "cnpj_dv", "identificador_matriz_filial", "nome_fantasia",
        "situacao_cadastral", "data_situacao_cadastral", "motivo_situacao_cadastral",
        "nome_cidade_exterior", "pais", "data_inicio_atividade", "cnae_fiscal",
        "cnae_fiscal_secundaria", "tipo_logradouro", "logradouro", "numero", "complemento",
        "bairro", "cep", "uf", "municipio", "ddd_1", "telefone_1", "ddd_2", "telefone_2",
        "ddd_fax", "fax", "correio_eletronico", "situacao_especial", "data_situacao_especial",
    ),
    widths={
        "cnpj_basico": 8, "cnpj_ordem": 4, "cnpj_dv": 2, "identificador_matriz_filial": 1,
        "nome_fantasia": 55, "situacao_cadastral": 2, "motivo_situacao_cadastral": 2,
        "nome_cidade_exterior": 55, "pais": 3, "cnae_fiscal": 10, "cnae_fiscal_secundaria": 1000,
        "tipo_logradouro": 20, "logradouro": 60, "numero": 6, "complemento": 156, "bairro": 50,
        "cep": 8, "uf": 2, "municipio": 4, "ddd_1": 4, "telefone_1": 9, "ddd_2": 4,
        "telefone_2": 9, "ddd_fax": 4, "fax": 9, "correio_eletronico": 115,
        "situacao_especial": 23,
    },
    dates=("data_situacao_cadastral", "data_inicio_atividade", "data_situacao_especial"),
    key=("cnpj_completo",),
)

SOCIOS = TableSpec(
    group="Socios",
    table="socios",
    raw_columns=(
        "cnpj_basico", "identificador_socio", "nome_socio_razao_social", "cnpj_cpf_socio",
        "qualificacao_socio", "data_entrada_sociedade", "pais", "representante_legal",
        "nome_representante", "qualificacao_representante_legal", "faixa_etaria",
    ),
    widths={
        "cnpj_basico": 8, "identificador_socio": 1, "nome_socio_razao_social": 150,
        "cnpj_cpf_socio": 14, "qualificacao_socio": 2, "pais": 3, "representante_legal": 11,
        "nome_representante": 60, "qualificacao_representante_legal": 2, "faixa_etaria": 1,
    },
    dates=("data_entrada_sociedade",),
)

SIMPLES = TableSpec(
    group="Simples",
    table="simples",
    raw_columns=(
        "cnpj_basico", "opcao_pelo_simples", "data_opcao_simples", "data_exclusao_simples",
        "opcao_mei", "data_opcao_mei", "data_exclusao_mei",
    ),
    widths={"cnpj_basico": 8, "opcao_pelo_simples": 1, "opcao_mei": 1},
    dates=("data_opcao_simples", "data_exclusao_simples", "data_opcao_mei", "data_exclusao_mei"),
    key=("cnpj_basico",),
)


def _dimension(group: str, code_width: int) -> TableSpec:
    return TableSpec(
        group=group,
        table=group.lower(),
        raw_columns=("codigo", "descricao"),
        widths={"codigo": code_width, "descricao": 255},
        key=("codigo",),
        keyed_by_company=False,
    )


# The six code tables and the width of their code column.
DIMENSIONS = (
    _dimension("Cnaes", 10),
    _dimension("Motivos", 2),
    _dimension("Municipios", 4),
    _dimension("Naturezas", 4),
    _dimension("Paises", 3),
    _dimension("Qualificacoes", 2),
)

MAIN_TABLES = (EMPRESAS, ESTABELECIMENTOS, SOCIOS, SIMPLES)
ALL_SPECS = MAIN_TABLES + DIMENSIONS
SPEC_BY_GROUP = {s.group: s for s in ALL_SPECS}
SPEC_BY_TABLE = {s.table: s for s in ALL_SPECS}
DIMENSION_GROUPS = tuple(s.group for s in DIMENSIONS)

# Groups split into numbered shards, e.g. Empresas0.zip ... Empresas9.zip.
SHARDED_GROUPS = ("Empresas", "Estabelecimentos", "Socios")

# Raw row tables of the load and the group each carries.
ROW_TABLES = {
    "establishment_rows": ESTABELECIMENTOS,
    "company_rows": EMPRESAS,
    "partner_rows": SOCIOS,
    "tax_option_rows": SIMPLES,
}

# Placeholder tokens that stand for a missing value (exact, case-sensitive).
SENTINEL_TOKENS = (
    "nan", "NaN", "NAN", "None", "NONE", "none", "NULL", "null", "Null", "<NA>",
    "na", "NA", "N/A", "n/a",
)

# Member-name hints, in match order, and the group each one names.
MEMBER_HINTS = (
    ("EMPRE", "Empresas"),
    ("ESTABEL", "Estabelecimentos"),
    ("SOCIO", "Socios"),
    ("SIMPLES", "Simples"),
    ("CNAE", "Cnaes"),
    ("MOTIV", "Motivos"),
    ("MUNIC", "Municipios"),
    ("NATJU", "Naturezas"),
    ("PAIS", "Paises"),
    ("QUALS", "Qualificacoes"),
)

# Labels of the coded view columns.
PORTE_LABELS = {
    "00": "Não Informado",
    "01": "Micro Empresa",
    "03": "Empresa de Pequeno Porte",
    "05": "Demais",
}
TIPO_UNIDADE_LABELS = {"1": "Matriz", "2": "Filial"}
TIPO_UNIDADE_UNKNOWN = "Desconhecido"
SITUACAO_LABELS = {
    "01": "Nula",
    "02": "Ativa",
    "03": "Suspensa",
    "04": "Inapta",
    "08": "Baixada",
}

# Ledger status domains.
RUN_STATUSES = ("EM_EXECUCAO", "SUCESSO", "FALHA", "CANCELADO")
RUN_FINAL_STATUSES = ("SUCESSO", "FALHA", "CANCELADO")
FILE_STATUSES = ("PENDENTE", "DOWNLOAD", "EXTRACAO", "PROCESSAMENTO", "SUCESSO", "FALHA")

RUN_ERROR_WIDTH = 4000
FILE_ERROR_WIDTH = 2000
FORCED_STOP_MESSAGE = "Interrompida por --force"
