"""State and municipality attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalis.functions.births import region_of_state

# Full state names by abbreviation.
STATE_NAMES = {
    "AC": "Acre", "AL": "Alagoas", "AP": "Amapá", "AM": "Amazonas", "BA": "Bahia",
    "CE": "Ceará", "DF": "Distrito Federal", "ES": "Espírito Santo", "GO": "Goiás",
    "MA": "Maranhão", "MT": "Mato Grosso", "MS": "Mato Grosso do Sul",
    "MG": "Minas Gerais", "PA": "Pará", "PB": "Paraíba", "PR": "Paraná",
    "PE": "Pernambuco", "PI": "Piauí", "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte", "RS": "Rio Grande do Sul", "RO": "Rondônia",
    "RR": "Roraima", "SC": "Santa Catarina", "SP": "São Paulo", "SE": "Sergipe",
    "TO": "Tocantins",
}

# Development level, population size and coastline of each state.
DEVELOPED = ("SP", "RJ", "MG", "RS", "PR", "SC", "ES", "GO", "DF")
DEVELOPING = ("BA", "PE", "CE", "PA", "MT", "MS")
LARGE = ("SP", "MG", "RJ", "BA", "PR", "RS")
MEDIUM = ("PE", "CE", "PA", "SC", "GO", "PB", "ES", "RN", "MT")
COASTAL = ("RS", "SC", "PR", "SP", "RJ", "ES", "BA", "SE", "AL", "PE", "PB", "RN",
           "CE", "PI", "MA", "PA", "AP")

# Capital of each state, upper-case and unaccented as municipality names are written.
CAPITALS = {
    "AC": "RIO BRANCO", "AL": "MACEIO", "AP": "MACAPA", "AM": "MANAUS",
    "BA": "SALVADOR", "CE": "FORTALEZA", "DF": "BRASILIA", "ES": "VITORIA",
    "GO": "GOIANIA", "MA": "SAO LUIS", "MT": "CUIABA", "MS": "CAMPO GRANDE",
    "MG": "BELO HORIZONTE", "PA": "BELEM", "PB": "JOAO PESSOA", "PR": "CURITIBA",
    "PE": "RECIFE", "PI": "TERESINA", "RJ": "RIO DE JANEIRO", "RN": "NATAL",
    "RS": "PORTO ALEGRE", "RO": "PORTO VELHO", "RR": "BOA VISTA",
    "SC": "FLORIANOPOLIS", "SP": "SAO PAULO", "SE": "ARACAJU", "TO": "PALMAS",
}


def _lookup(c: Column, mapping: dict[str, str]) -> Column:
    """Literal map lookup; NULL for an unknown or NULL key."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def state_name(uf: Column) -> Column:
    """Full state name; an unknown value passes through unchanged."""
    return F.coalesce(_lookup(uf, STATE_NAMES), uf)


def development_level(uf: Column) -> Column:
    return (F.when(uf.isin(*DEVELOPED), "Desenvolvido")
            .when(uf.isin(*DEVELOPING), "Em Desenvolvimento")
            .otherwise("Emergente"))


def population_size(uf: Column) -> Column:
    return (F.when(uf.isin(*LARGE), "Grande")
            .when(uf.isin(*MEDIUM), "Médio")
            .otherwise("Pequeno"))


def is_coastal(uf: Column) -> Column:
    return F.coalesce(uf.isin(*COASTAL), F.lit(False))


def state_profile(uf: Column) -> dict[str, Column]:
    """Region, development level, population size class and coastal flag."""
    return {
        "regiao": region_of_state(uf, "Não Classificado"),
        "nivel_desenvolvimento": development_level(uf),
        "porte_populacional": population_size(uf),
        "estado_litoraneo": is_coastal(uf),
    }


def is_capital(uf: Column, municipio: Column) -> Column:
    """True when the municipality name contains its state's capital name.

    Matching is a case- and accent-sensitive substring test, so ``SÃO PAULO``
    is not the capital while a longer name containing ``SAO PAULO`` is.
    """
    return F.coalesce(municipio.contains(_lookup(uf, CAPITALS)), F.lit(False))


def urban_class(capital: Column, rank_in_state: Column) -> Column:
    """Capital, one of the five largest of its state, or interior."""
    return (F.when(capital, "Capital")
            .when(rank_in_state <= 5, "Cidade Principal")
            .otherwise("Interior"))
