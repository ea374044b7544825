"""Batch quality: blank cells, non-positive amounts, orphan claims, scores and verdicts.

Every check is counted from a compact *violation profile*: rows are grouped by batch
date, file and the pattern of their violations (which cells are blank, the class of each
amount, whether a claim is an orphan). The grouping runs with map-side partial
aggregation, so even a file or key holding a large share of all rows reaches each reducer
as a handful of pattern rows. The profile is tiny (files x patterns), and every score,
verdict and audit count below is derived from it; the only other read it needs is a scan
of the policy key column for the orphan check.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.functions import (
    amount_class, batch_date, is_blank, key_text, rate_text, safe_rate, to_number,
)
from claimflow.functions.text import BLANK, UNREADABLE
from claimflow.operators.manifest import file_checks

# Amount cell states used in the profile.
NEGATIVE = "negativo"
ZERO = "cero"
POSITIVE = "positivo"

PROFILE_AMOUNTS = ["suma_asegurada", "prima_mensual", "monto_reclamado"]


def profile_columns(table: str) -> list[str]:
    """Columns whose blank cells are tracked, in bit order of the blank mask."""
    return C.DATA_COLUMNS[table]


def amount_state(c: str) -> F.Column:
    """blank / negativo / cero / positivo / ilegible for an amount cell."""
    value = to_number(c)
    # Every condition uses the number, so a cell is parsed once.
    return (F.when(value > 0, F.lit(POSITIVE))
            .when(value == 0, F.lit(ZERO))
            .when(value < 0, F.lit(NEGATIVE))
            .otherwise(F.when(is_blank(c), F.lit(BLANK)).otherwise(F.lit(UNREADABLE))))


def blank_mask(raw: DataFrame, table: str) -> F.Column:
    """Bit i set when column i of ``profile_columns(table)`` is blank in the row."""
    have = set(raw.columns)
    bits = [F.when(is_blank(c), F.lit(1 << i)).otherwise(F.lit(0))
            for i, c in enumerate(profile_columns(table)) if c in have]
    return reduce(add, bits, F.lit(0)).cast("long")


def header_mask(files: DataFrame) -> F.Column:
    """Bit i set when the file's header names column i of its table's profile columns."""
    def mask(table: str) -> F.Column:
        bits = [F.when(F.array_contains("encabezado", F.lit(c)), F.lit(1 << i)).otherwise(0)
                for i, c in enumerate(profile_columns(table))]
        return reduce(add, bits, F.lit(0)).cast("long")
    return (F.when(F.col("tabla") == C.POLICY_TABLE, mask(C.POLICY_TABLE))
            .otherwise(mask(C.CLAIM_TABLE)))


def policy_keys(policies: DataFrame) -> DataFrame:
    """Distinct (batch date, policy key) pairs; all blank keys count as one null key."""
    return (policies.select("fecha_proceso", key_text("poliza_id").alias("_clave"))
            .distinct().withColumn("_existe", F.lit(True)))


def with_orphan_flag(claims_agg: DataFrame, policies: DataFrame) -> DataFrame:
    """Mark pre-aggregated claim rows whose key matches no policy row of their batch.

    ``claims_agg`` must carry ``fecha_proceso`` and ``_clave``. Blank keys match blank
    keys (null-safe equality). The claim side is already grouped by key, so a policy with
    many claims adds one row per pattern, not one per claim, to the join.
    """
    keys = policy_keys(policies)
    joined = claims_agg.join(
        keys,
        (claims_agg["fecha_proceso"] == keys["fecha_proceso"])
        & claims_agg["_clave"].eqNullSafe(keys["_clave"]),
        "left",
    )
    return joined.select(
        *[claims_agg[c] for c in claims_agg.columns],
        keys["_existe"].isNull().alias("huerfano"),
    )


def violation_profile(policies: DataFrame, claims: DataFrame,
                      key_policies: DataFrame | None = None, orphans: bool = True) -> DataFrame:
    """Rows per batch date, file and violation pattern, for both tables.

    Inputs are raw rows with ``fecha_proceso``. Orphans are judged against the keys of
    ``key_policies`` (default: ``policies``); without ``orphans`` that join is left out and
    ``huerfano`` is null. Columns: tabla, fecha_proceso, archivo,
    mascara (blank-cell bits), suma_asegurada / prima_mensual / monto_reclamado (amount
    states, null for the other table), huerfano, filas.
    """
    pol = policies.groupBy(
        "fecha_proceso", "archivo",
        blank_mask(policies, C.POLICY_TABLE).alias("mascara"),
        amount_state("suma_asegurada").alias("suma_asegurada"),
        amount_state("prima_mensual").alias("prima_mensual"),
    ).agg(F.count(F.lit(1)).alias("filas"))
    pol = pol.select(
        F.lit(C.POLICY_TABLE).alias("tabla"), "fecha_proceso", "archivo", "mascara",
        "suma_asegurada", "prima_mensual", F.lit(None).cast("string").alias("monto_reclamado"),
        F.lit(False).alias("huerfano"), "filas",
    )
    by_key = [key_text("poliza_id").alias("_clave")] if orphans else []
    cla = claims.groupBy(
        "fecha_proceso", "archivo", *by_key,
        blank_mask(claims, C.CLAIM_TABLE).alias("mascara"),
        amount_state("monto_reclamado").alias("monto_reclamado"),
    ).agg(F.count(F.lit(1)).alias("filas"))
    if orphans:
        cla = with_orphan_flag(cla, policies if key_policies is None else key_policies).groupBy(
            "fecha_proceso", "archivo", "mascara", "monto_reclamado", "huerfano",
        ).agg(F.sum("filas").alias("filas"))
    else:
        cla = cla.withColumn("huerfano", F.lit(None).cast("boolean"))
    cla = cla.select(
        F.lit(C.CLAIM_TABLE).alias("tabla"), "fecha_proceso", "archivo", "mascara",
        F.lit(None).cast("string").alias("suma_asegurada"),
        F.lit(None).cast("string").alias("prima_mensual"),
        "monto_reclamado", "huerfano", "filas",
    )
    return pol.unionByName(cla)


def with_header(profile: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each file's header bit mask to the profile (``cabecera``).

    A file missing from the manifest is treated as having every profile column.
    """
    heads = files.select(F.col("ruta").alias("archivo"), header_mask(files).alias("cabecera"))
    full = (F.when(F.col("tabla") == C.POLICY_TABLE,
                   F.lit((1 << len(profile_columns(C.POLICY_TABLE))) - 1))
            .otherwise(F.lit((1 << len(profile_columns(C.CLAIM_TABLE))) - 1)))
    return profile.join(heads, "archivo", "left").withColumn(
        "cabecera", F.coalesce(F.col("cabecera"), full.cast("long")))


def _nonpos(c: str) -> F.Column:
    return F.coalesce(F.col(c).isin(NEGATIVE, ZERO), F.lit(False))


def pattern_measures(profile: DataFrame) -> DataFrame:
    """Per pattern row: counted blanks, non-positive amounts, orphans, invalid rows."""
    blanks = F.bit_count(F.col("mascara").bitwiseAND(F.col("cabecera"))).cast("long")
    nonpos = reduce(add, [_nonpos(c).cast("long") for c in PROFILE_AMOUNTS])
    orphan = F.col("huerfano").cast("long")
    unreadable = reduce(lambda a, b: a | b,
                        [F.coalesce(F.col(c) == UNREADABLE, F.lit(False)) for c in PROFILE_AMOUNTS])
    invalid = (blanks > 0) | (nonpos > 0) | F.col("huerfano")
    return profile.withColumns({
        "nulos": blanks * F.col("filas"),
        "no_positivos": nonpos * F.col("filas"),
        "huerfanos": orphan * F.col("filas"),
        "invalidas": F.when(invalid, F.col("filas")).otherwise(F.lit(0)).cast("long"),
        "ilegible": unreadable,
    })


def file_measures(policies: DataFrame, claims: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: rows, blanks, non-positive amounts, orphans, invalid rows, unreadable."""
    measured = pattern_measures(with_header(violation_profile(policies, claims), files))
    return measured.groupBy("tabla", "fecha_proceso", "archivo").agg(
        F.sum("filas").alias("filas"),
        F.sum("nulos").alias("nulos"),
        F.sum("no_positivos").alias("no_positivos"),
        F.sum("huerfanos").alias("huerfanos"),
        F.sum("invalidas").alias("invalidas"),
        F.bool_or("ilegible").alias("ilegible"),
    )


def quality_scores(file_stats: DataFrame) -> DataFrame:
    """Per batch date with rows: row counts, violations by kind, errors and error rate."""
    is_pol = F.col("tabla") == C.POLICY_TABLE
    agg = file_stats.groupBy("fecha_proceso").agg(
        F.coalesce(F.sum(F.when(is_pol, F.col("filas"))), F.lit(0)).cast("long").alias("filas_polizas"),
        F.coalesce(F.sum(F.when(~is_pol, F.col("filas"))), F.lit(0)).cast("long").alias("filas_siniestros"),
        F.sum("nulos").cast("long").alias("nulos"),
        F.sum("no_positivos").cast("long").alias("no_positivos"),
        F.sum("huerfanos").cast("long").alias("huerfanos"),
    )
    errors = F.col("nulos") + F.col("no_positivos") + F.col("huerfanos")
    return agg.withColumn("errores", errors).withColumn(
        "tasa_error", safe_rate(F.col("errores"), F.col("filas_polizas") + F.col("filas_siniestros")))


def verdicts(files: DataFrame, file_stats: DataFrame,
             threshold: float = C.CORRUPTION_THRESHOLD) -> DataFrame:
    """Verdict of every batch date in the manifest.

    The reason is the first that holds: missing_file, schema, parse, type, rate. Counts and
    rate are reported only for accepted batches and batches rejected on the rate.
    """
    checks = file_checks(files)
    stats = file_stats.groupBy("fecha_proceso").agg(
        F.sum("filas").cast("long").alias("_filas"),
        (F.sum("nulos") + F.sum("no_positivos") + F.sum("huerfanos")).cast("long").alias("_errores"),
        F.bool_or("ilegible").alias("_ilegible"),
    )
    joined = checks.join(stats, "fecha_proceso", "left")
    filas = F.coalesce(F.col("_filas"), F.lit(0)).cast("long")
    errores = F.coalesce(F.col("_errores"), F.lit(0)).cast("long")
    rate = safe_rate(errores, filas)
    reason = (F.when(F.col("falta_archivo"), F.lit("missing_file"))
              .when(F.col("falta_columna"), F.lit("schema"))
              .when(F.col("ilegible"), F.lit("parse"))
              .when(F.coalesce(F.col("_ilegible"), F.lit(False)), F.lit("type"))
              .when(rate > F.lit(threshold), F.lit("rate")))
    scored = joined.select("fecha_proceso", filas.alias("filas"), errores.alias("errores"),
                           rate.alias("tasa_error"), reason.alias("motivo"))
    shown = F.col("motivo").isNull() | (F.col("motivo") == "rate")
    return scored.select(
        "fecha_proceso",
        F.when(shown, F.col("filas")).alias("filas"),
        F.when(shown, F.col("errores")).alias("errores"),
        F.when(shown, F.col("tasa_error")).alias("tasa_error"),
        F.when(shown, rate_text(F.col("tasa_error"))).alias("tasa_texto"),
        F.when(F.col("motivo").isNull(), F.lit(C.VALID)).otherwise(F.lit(C.CORRUPT)).alias("estado_final"),
        "motivo",
    )


def audit_records(files: DataFrame, file_stats: DataFrame, batch_verdicts: DataFrame,
                  run_id: F.Column, seconds: F.Column) -> DataFrame:
    """One audit row per landed file: valid and invalid rows, rate, verdict and reason."""
    v = batch_verdicts.select("fecha_proceso", "tasa_error", "estado_final", "motivo")
    stats = file_stats.select(F.col("archivo").alias("ruta"), "filas", "invalidas")
    rows = files.select("ruta", "fecha_proceso").join(stats, "ruta", "left").join(v, "fecha_proceso", "left")
    shown = F.col("motivo").isNull() | (F.col("motivo") == "rate")
    filas = F.coalesce(F.col("filas"), F.lit(0)).cast("long")
    invalid = F.coalesce(F.col("invalidas"), F.lit(0)).cast("long")
    return rows.select(
        run_id.cast("string").alias("proceso_id"),
        "fecha_proceso",
        F.col("ruta").alias("nombre_archivo"),
        F.when(shown, filas - invalid).alias("registros_validos"),
        F.when(shown, invalid).alias("registros_invalidos"),
        F.when(shown, F.col("tasa_error")).alias("tasa_error"),
        seconds.cast("long").alias("tiempo_ejecucion_seg"),
        "estado_final",
        F.col("motivo").alias("mensaje_error"),
    )


def rule_counts(policies: DataFrame, claims: DataFrame, files: DataFrame) -> DataFrame:
    """Per batch date with rows, the count of each of the six quality rules."""
    measured = pattern_measures(with_header(violation_profile(policies, claims), files))
    pol = F.col("tabla") == C.POLICY_TABLE
    per_date = measured.groupBy("fecha_proceso").agg(
        F.sum(F.when(pol, F.col("nulos")).otherwise(0)).alias("p_nulos"),
        F.sum(F.when(pol & _nonpos("suma_asegurada"), F.col("filas")).otherwise(0)).alias("p_suma"),
        F.sum(F.when(pol & _nonpos("prima_mensual"), F.col("filas")).otherwise(0)).alias("p_prima"),
        F.sum(F.when(~pol, F.col("nulos")).otherwise(0)).alias("s_nulos"),
        F.sum(F.when(~pol & _nonpos("monto_reclamado"), F.col("filas")).otherwise(0)).alias("s_monto"),
        F.sum(F.when(~pol, F.col("huerfanos")).otherwise(0)).alias("s_huerfanos"),
    )
    rules = [
        (C.POLICY_TABLE, "nulos", "p_nulos"),
        (C.POLICY_TABLE, "suma_no_positiva", "p_suma"),
        (C.POLICY_TABLE, "prima_no_positiva", "p_prima"),
        (C.CLAIM_TABLE, "nulos", "s_nulos"),
        (C.CLAIM_TABLE, "monto_no_positivo", "s_monto"),
        (C.CLAIM_TABLE, "huerfanos", "s_huerfanos"),
    ]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(t).alias("tabla"), F.lit(r).alias("regla"),
                 F.col(c).cast("long").alias("casos")) for t, r, c in rules]))
    return per_date.select("fecha_proceso", stacked.alias("r")).select(
        "fecha_proceso", "r.tabla", "r.regla", "r.casos")


def null_profile(policies: DataFrame, claims: DataFrame, files: DataFrame) -> DataFrame:
    """Blank cells per file and header column (extras included), with the file's rows.

    Every file with a non-empty header gets one row per column it names, with zero counts
    when the column has no blanks or the file has no rows.
    """
    profile = violation_profile(policies, claims, orphans=False)
    per_file = profile.groupBy("archivo", "mascara").agg(F.sum("filas").alias("filas"))
    heads = files.where(F.size("encabezado") > 0).select(
        F.col("ruta").alias("archivo"), "tabla", "fecha_proceso",
        F.explode("encabezado").alias("columna"))
    pol_idx = {c: i for i, c in enumerate(profile_columns(C.POLICY_TABLE))}
    cla_idx = {c: i for i, c in enumerate(profile_columns(C.CLAIM_TABLE))}

    def bit_of(idx: dict[str, int]) -> F.Column:
        expr = F.lit(None).cast("int")
        for name, i in idx.items():
            expr = F.when(F.col("columna") == name, F.lit(i)).otherwise(expr)
        return expr

    heads = heads.withColumn(
        "_bit", F.when(F.col("tabla") == C.POLICY_TABLE, bit_of(pol_idx)).otherwise(bit_of(cla_idx)))
    joined = heads.join(per_file, "archivo", "left")
    hit = F.coalesce(F.call_function("shiftright", F.col("mascara"), F.col("_bit")).bitwiseAND(F.lit(1)) == 1,
                     F.lit(False))
    return joined.groupBy("fecha_proceso", "tabla", "columna", "archivo").agg(
        F.coalesce(F.sum("filas"), F.lit(0)).cast("long").alias("filas"),
        F.coalesce(F.sum(F.when(hit, F.col("filas")).otherwise(0)), F.lit(0)).cast("long").alias("nulos"),
    ).select("fecha_proceso", "tabla", "columna", "filas", "nulos")


def non_positive_amounts(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Numeric amounts <= 0 per batch date with rows and amount column; zeros included."""
    def count(raw: DataFrame, cols: list[str]) -> DataFrame:
        value = {c: to_number(c) for c in cols}
        agg = raw.groupBy("fecha_proceso").agg(*[
            F.count_if(F.coalesce(value[c] <= 0, F.lit(False))).alias(c) for c in cols])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("columna"), F.col(c).cast("long").alias("casos")) for c in cols]))
        return agg.select("fecha_proceso", stacked.alias("r")).select("fecha_proceso", "r.columna", "r.casos")
    return count(policies, C.AMOUNT_COLUMNS[C.POLICY_TABLE]).unionByName(
        count(claims, C.AMOUNT_COLUMNS[C.CLAIM_TABLE]))


def orphan_claims(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Claim rows whose policy key matches no policy row of the same batch date.

    One row per batch date and distinct raw (siniestro_id, poliza_id) pair among orphans,
    with the number of orphan rows holding it.
    """
    grouped = claims.groupBy(
        "fecha_proceso", "siniestro_id", "poliza_id", key_text("poliza_id").alias("_clave"),
    ).agg(F.count(F.lit(1)).alias("filas"))
    flagged = with_orphan_flag(grouped, policies)
    return flagged.where("huerfano").groupBy("fecha_proceso", "siniestro_id", "poliza_id").agg(
        F.sum("filas").cast("long").alias("filas"))


def fault_presence(policies: DataFrame, claims: DataFrame, files: DataFrame) -> DataFrame:
    """Per batch date with rows: whether each kind of fault occurs at all."""
    measured = pattern_measures(with_header(violation_profile(policies, claims, orphans=False), files))
    pol = F.col("tabla") == C.POLICY_TABLE

    def any_of(cond: F.Column) -> F.Column:
        return F.coalesce(F.bool_or(cond), F.lit(False))

    return measured.groupBy("fecha_proceso").agg(
        any_of(F.col("suma_asegurada") == NEGATIVE).alias("suma_negativa"),
        any_of(F.col("prima_mensual") == NEGATIVE).alias("prima_negativa"),
        any_of(F.col("monto_reclamado") == ZERO).alias("monto_cero"),
        any_of(pol & (F.col("nulos") > 0)).alias("nulo_polizas"),
        any_of(~pol & (F.col("nulos") > 0)).alias("nulo_siniestros"),
    )


def unreadable_values(raw: DataFrame, table: str) -> DataFrame:
    """Per file and amount column: unreadable cells, distinct texts and the smallest one."""
    parts = []
    for c in C.AMOUNT_COLUMNS[table]:
        bad = raw.where(amount_class(c) == UNREADABLE).select("archivo", F.col(c).alias("texto"))
        parts.append(bad.groupBy("archivo").agg(
            F.count(F.lit(1)).alias("valores"),
            F.count_distinct("texto").alias("distintos"),
            F.min("texto").alias("ejemplo"),
        ).select("archivo", F.lit(c).alias("columna"), "valores", "distintos", "ejemplo"))
    return reduce(DataFrame.unionByName, parts)


def amount_dictionary(raw: DataFrame, table: str) -> DataFrame:
    """Every distinct raw amount text per column, with its class, value and row count."""
    parts = []
    for c in C.AMOUNT_COLUMNS[table]:
        texts = raw.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("texto")).agg(
            F.count(F.lit(1)).alias("filas"))
        parts.append(texts.select(
            F.lit(c).alias("columna"), "texto",
            amount_class("texto").alias("clase"),
            to_number("texto").alias("valor"),
            "filas",
        ))
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(raw: DataFrame, table: str) -> DataFrame:
    """Per file: rows, repeated rows (over all columns) and keys on more than one row.

    Rows are compared by a SHA-256 fingerprint of all their columns (nulls included), so
    the shuffle carries 32 bytes per distinct row instead of the whole row.
    """
    cols = [c for c in raw.columns if c != "fecha_proceso"]
    key = C.KEY_COLUMN[table]
    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
    lines = raw.groupBy("archivo", fingerprint.alias("_huella")).agg(F.count(F.lit(1)).alias("n")).groupBy(
        "archivo").agg(
        F.sum("n").cast("long").alias("filas"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("filas_repetidas"),
    )
    keys = (raw.where(~is_blank(key)).groupBy("archivo", key).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("archivo").agg(F.count_if(F.col("n") > 1).cast("long").alias("claves_repetidas")))
    return lines.join(keys, "archivo", "left").select(
        "archivo", F.lit(table).alias("tabla"), batch_date("archivo").alias("fecha_proceso"),
        "filas", "filas_repetidas",
        F.coalesce(F.col("claves_repetidas"), F.lit(0)).cast("long").alias("claves_repetidas"),
    )
