"""What happened to establishments over time: openings and closures, past versions, and partners' entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastre.functions.dates import snapshot_date
from cadastre.operators.load import clean_establishments, dedupe_keep_last

CLOSED = "08"
DEMOGRAPHY_COLUMNS = ["uf", "cnae_fiscal", "data_inicio_atividade", "situacao_cadastral", "data_situacao_cadastral"]
HEAD_OFFICE = "1"
HEAD_OFFICE_COLUMNS = ["valid_from", "cnpj_completo", "valid_to", "situacao_cadastral", "cnae_fiscal", "uf", "municipio"]


def business_demography(establishments: DataFrame) -> DataFrame:
    """Openings, closures and remaining stock per state, activity division and month.

    Establishments without an opening date are left out, and so are closed ones without a
    closing date or with one before the opening. Unknown states and divisions are groups of
    their own. The running total goes over months, not establishments, so its groups stay small.
    """
    opened, ended = F.col("data_inicio_atividade"), F.col("data_situacao_cadastral")
    closed = F.coalesce(F.col("situacao_cadastral") == CLOSED, F.lit(False))
    known = establishments.where(opened.isNotNull() & (~closed | F.coalesce(ended >= opened, F.lit(False))))
    opening = F.struct(F.trunc(opened, "month").alias("mes"), F.lit(1).alias("abertas"), F.lit(0).alias("fechadas"))
    closure = F.struct(F.trunc(ended, "month").alias("mes"), F.lit(0).alias("abertas"), F.lit(1).alias("fechadas"))
    events = known.select(
        "uf", F.substring("cnae_fiscal", 1, 2).alias("divisao"),
        F.inline(F.when(closed, F.array(opening, closure)).otherwise(F.array(opening))),
    )
    months = events.groupBy("uf", "divisao", "mes").agg(F.sum("abertas").alias("abertas"), F.sum("fechadas").alias("fechadas"))
    so_far = Window.partitionBy("uf", "divisao").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("estoque", F.sum(F.col("abertas") - F.col("fechadas")).over(so_far))


def establishment_history(raw: DataFrame, load_time) -> DataFrame:
    """Every version of every establishment, with the dates between which it was valid.

    A version lasts over successive snapshots that hold the key with the same values. It ends
    at the next snapshot, which has other values ('changed') or lacks the key ('left'), or is
    still valid. All snapshots are cleaned in one pass; a key has at most one row in each, so
    no window grows with anything but the number of snapshots.
    """
    load = clean_establishments(raw, None, load_time)
    values = [c for c in load.curated_columns if c not in ("cnpj_completo", "snapshot_date", "data_carga")]
    rows = dedupe_keep_last(load.kept.drop("snapshot_date", "data_carga"), ["cnpj_completo", "snapshot"])

    # One row per monthly dump: its number, its date and the date of the one after it.
    in_order = Window.orderBy("snapshot")
    calendar = raw.select("snapshot").where("snapshot is not null").distinct().select(
        "snapshot", F.row_number().over(in_order).alias("number"), snapshot_date("snapshot").alias("date"),
        F.lead(snapshot_date("snapshot")).over(in_order).alias("next_date"),
    )
    of_key = Window.partitionBy("cnpj_completo")
    by_time = of_key.orderBy("number")
    # The calendar is as short as the list of dumps, so it goes to the versions, which stay where they are.
    numbered = rows.join(F.broadcast(calendar.select("snapshot", "number", F.col("date").alias("valid_from"))), "snapshot")
    held = F.struct(*values)
    compared = numbered.select(
        "cnpj_completo", "number", "valid_from", *values,
        F.lag("number").over(by_time).alias("previous"),
        held.eqNullSafe(F.lag(held).over(by_time)).alias("same"),
        F.max("number").over(of_key).alias("latest"),
    )
    starts = compared.where("previous is null or previous < number - 1 or not same")
    spans = starts.select(
        "cnpj_completo", "valid_from", *values,
        F.coalesce(F.lead("previous").over(by_time), "latest").alias("number"),
        F.lead("number").over(by_time).alias("next_start"),
    )
    reason = F.when(F.col("next_date").isNull(), None).when(F.col("next_start") == F.col("number") + 1, "changed").otherwise("left")
    return spans.join(F.broadcast(calendar.select("number", "next_date")), "number").select(
        "cnpj_completo", "valid_from", F.col("next_date").alias("valid_to"), reason.alias("end_reason"), *values,
    )


def partners_at_entry(partners: DataFrame, versions: DataFrame) -> DataFrame:
    """Each partner row with the version of the company's head office on the date of entry.

    `versions` is an establishment history. `basis` is 'valid' where a version was valid on that
    date and 'earliest' where the entry precedes the first known version, which then stands in.
    Without a date of entry, a head office, or a version at the time, all columns of the head
    office are null. Of several head offices the one that changed last counts, then the one with
    the highest key. Every partner row is kept once, repeated rows included.

    A company's versions are as few as the dumps, so they travel as one array to its partners,
    however many those are, and no partner row meets more than one row.
    """
    offices = versions.where(F.col("identificador_matriz_filial") == HEAD_OFFICE)
    offices = offices.groupBy("cnpj_basico").agg(F.array_sort(F.collect_list(F.struct(*HEAD_OFFICE_COLUMNS))).alias("offices"))
    entry = F.col("data_entrada_sociedade")
    valid = F.filter("offices", lambda o: (o["valid_from"] <= entry) & (o["valid_to"].isNull() | (o["valid_to"] > entry)))
    first = F.get("offices", F.lit(0))
    early = entry < first["valid_from"]
    found = F.when(early, first).otherwise(F.get(valid, F.size(valid) - 1))
    basis = F.when(early, "earliest").when(F.size(valid) > 0, "valid")
    joined = partners.join(offices, "cnpj_basico", "left").withColumns({"office": found, "basis": basis})
    return joined.select(*partners.columns, "basis", *(F.col(f"office.{c}").alias(c) for c in HEAD_OFFICE_COLUMNS))
