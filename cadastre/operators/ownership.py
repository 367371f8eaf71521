"""Companies tied together by ownership and by shared partners.

A partner that is a company itself is known by a 14-character document, whose first eight
characters are its key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.operators.components import components

PERSON = ["identificador_socio", "cnpj_cpf_socio", "nome_socio_razao_social"]


@dataclass
class Ownership:
    """Company keys, the distinct partners of each, and which company owns part of which."""

    companies: DataFrame  # cnpj_basico
    partners: DataFrame  # cnpj_basico and the columns of PERSON
    owners: DataFrame  # owner, owned


def read_ownership(companies: DataFrame, partners: DataFrame, folder: str) -> Ownership:
    """The partners and owners that belong to registered companies.

    Tables that are read several times are written under `folder`, which every executor must reach.
    """
    spark = companies.sparkSession
    companies.select("cnpj_basico").write.parquet(f"{folder}/companies")
    known = spark.read.parquet(f"{folder}/companies")
    partners.select("cnpj_basico", *PERSON).distinct().join(known, "cnpj_basico", "left_semi").write.parquet(f"{folder}/partners")
    own = spark.read.parquet(f"{folder}/partners")
    owners = own.where("identificador_socio = '1' AND length(cnpj_cpf_socio) = 14")
    owners = owners.select(F.substring("cnpj_cpf_socio", 1, 8).alias("owner"), F.col("cnpj_basico").alias("owned")).distinct()
    return Ownership(known, own, owners.join(known, F.col("owner") == F.col("cnpj_basico"), "left_semi"))


def economic_groups(ownership: Ownership, folder: str) -> DataFrame:
    """(cnpj_basico, grupo, empresas): each company's group, named after its smallest key, and its size.

    Companies are linked where one owns part of the other or both have the same person as
    partner. Each company of a person is linked with the smallest of them, so a person with
    many companies costs as many links, not all pairs. A company without links is a group of one.
    """
    person = ["cnpj_cpf_socio", "nome_socio_razao_social"]
    persons = ownership.partners.where("identificador_socio = '2' AND cnpj_cpf_socio IS NOT NULL AND nome_socio_razao_social <> ''")
    smallest = persons.groupBy(*person).agg(F.min("cnpj_basico").alias("a"), F.count("*").alias("companies")).where("companies > 1")
    shared = persons.join(smallest, person).select("a", F.col("cnpj_basico").alias("b"))
    roots = components(ownership.owners.toDF("a", "b").unionByName(shared), f"{folder}/components")
    placed = ownership.companies.join(roots, F.col("cnpj_basico") == F.col("node"), "left")
    placed = placed.select("cnpj_basico", F.coalesce("root", "cnpj_basico").alias("grupo"))
    return placed.join(placed.groupBy("grupo").agg(F.count("*").alias("empresas")), "grupo").select("cnpj_basico", "grupo", "empresas")


def ultimate_owners(ownership: Ownership, folder: str) -> DataFrame:
    """(cnpj_basico, the end owner, nivel): who stands behind each company, and the fewest steps to them.

    End owners are persons and foreign partners. In each round the owners found in the one
    before pass on to the companies that their company owns part of, unless these had them
    already; so circles end, and there are as many rounds as the longest of the shortest chains.
    """
    spark = ownership.partners.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    ends = ownership.partners.where("identificador_socio IN ('2', '3')")
    people = stored(ends.select(*PERSON).distinct().withColumn("person", F.monotonically_increasing_id()), "people")
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"p.{c}")) for c in PERSON]
    newest = stored(ends.alias("e").join(people.alias("p"), same).select("cnpj_basico", "person", F.lit(1).alias("nivel")), "level-1")
    found, level = newest, 1
    while not newest.isEmpty():
        level += 1
        passed = newest.join(ownership.owners, F.col("cnpj_basico") == F.col("owner"))
        passed = passed.select(F.col("owned").alias("cnpj_basico"), "person").distinct()
        newest = passed.join(found, ["cnpj_basico", "person"], "left_anti").withColumn("nivel", F.lit(level))
        newest = stored(newest, f"level-{level}")
        found = found.unionByName(newest)
    return found.join(people, "person").select("cnpj_basico", *PERSON, "nivel")
