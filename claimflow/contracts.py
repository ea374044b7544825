"""Data contracts of the insurance feed: column lists, warehouse schemas and thresholds."""

from __future__ import annotations

from pyspark.sql import types as T

POLICY_TABLE = "polizas"
CLAIM_TABLE = "siniestros"

# Required policy columns, in contract order.
POLICY_REQUIRED = [
    "poliza_id", "cliente_id", "producto", "suma_asegurada",
    "prima_mensual", "fecha_inicio", "estado", "region",
]
# Optional policy columns that some files add after the required ones.
POLICY_OPTIONAL = ["canal"]
POLICY_COLUMNS = POLICY_REQUIRED + POLICY_OPTIONAL

# Required claim columns, in contract order.
CLAIM_REQUIRED = [
    "siniestro_id", "poliza_id", "fecha_siniestro", "tipo_siniestro",
    "monto_reclamado", "estado",
]
CLAIM_COLUMNS = list(CLAIM_REQUIRED)

REQUIRED_COLUMNS = {POLICY_TABLE: POLICY_REQUIRED, CLAIM_TABLE: CLAIM_REQUIRED}
DATA_COLUMNS = {POLICY_TABLE: POLICY_COLUMNS, CLAIM_TABLE: CLAIM_COLUMNS}
AMOUNT_COLUMNS = {
    POLICY_TABLE: ["suma_asegurada", "prima_mensual"],
    CLAIM_TABLE: ["monto_reclamado"],
}
DATE_COLUMNS = {POLICY_TABLE: ["fecha_inicio"], CLAIM_TABLE: ["fecha_siniestro"]}
KEY_COLUMN = {POLICY_TABLE: "poliza_id", CLAIM_TABLE: "siniestro_id"}

# A batch is rejected when its error rate is strictly above this share.
CORRUPTION_THRESHOLD = 0.10
# Encoding every landed file must have.
EXPECTED_ENCODING = "UTF-8"
# Hour (UTC) of the day after the batch date at which the daily run is due.
RUN_HOUR_UTC = 2

# Verdicts and the reasons for rejection, in the order they are checked.
VALID = "VALIDO"
CORRUPT = "CORRUPTO"
REASONS = ["missing_file", "schema", "parse", "type", "rate"]

SUMMARY_TABLE = "resumen_producto_diario"
AUDIT_TABLE = "auditoria_proceso"

SUMMARY_SCHEMA = T.StructType([
    T.StructField("producto", T.StringType()),
    T.StructField("numero_polizas", T.LongType()),
    T.StructField("total_suma_asegurada", T.DoubleType()),
    T.StructField("total_prima_mensual", T.DoubleType()),
    T.StructField("numero_siniestros", T.LongType()),
    T.StructField("total_monto_reclamado", T.DoubleType()),
    T.StructField("fecha_carga", T.DateType()),
])
SUMMARY_PARTITION = "fecha_carga"
SUMMARY_DESCRIPTION = "Daily summary of policies and claims per product."

AUDIT_SCHEMA = T.StructType([
    T.StructField("proceso_id", T.StringType()),
    T.StructField("fecha_proceso", T.DateType()),
    T.StructField("nombre_archivo", T.StringType()),
    T.StructField("registros_validos", T.LongType()),
    T.StructField("registros_invalidos", T.LongType()),
    T.StructField("tasa_error", T.DoubleType()),
    T.StructField("tiempo_ejecucion_seg", T.LongType()),
    T.StructField("estado_final", T.StringType()),
    T.StructField("mensaje_error", T.StringType()),
])
AUDIT_PARTITION = "fecha_proceso"
AUDIT_DESCRIPTION = "Audit record of every pipeline run, one row per run and file."

# Typed policy rows as ingested.
POLICY_TYPED_SCHEMA = T.StructType([
    T.StructField("fecha_proceso", T.DateType()),
    T.StructField("poliza_id", T.StringType()),
    T.StructField("cliente_id", T.StringType()),
    T.StructField("producto", T.StringType()),
    T.StructField("suma_asegurada", T.DoubleType()),
    T.StructField("prima_mensual", T.DoubleType()),
    T.StructField("fecha_inicio", T.DateType()),
    T.StructField("estado", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("canal", T.StringType()),
    T.StructField("archivo", T.StringType()),
])

# Typed claim rows as ingested.
CLAIM_TYPED_SCHEMA = T.StructType([
    T.StructField("fecha_proceso", T.DateType()),
    T.StructField("siniestro_id", T.StringType()),
    T.StructField("poliza_id", T.StringType()),
    T.StructField("fecha_siniestro", T.DateType()),
    T.StructField("tipo_siniestro", T.StringType()),
    T.StructField("monto_reclamado", T.DoubleType()),
    T.StructField("estado", T.StringType()),
    T.StructField("archivo", T.StringType()),
])

# Landed-file manifest: one row per file.
MANIFEST_SCHEMA = T.StructType([
    T.StructField("ruta", T.StringType()),
    T.StructField("tabla", T.StringType()),
    T.StructField("llegada", T.TimestampType()),
    T.StructField("encabezado", T.ArrayType(T.StringType())),
    T.StructField("codificacion", T.StringType()),
    T.StructField("lineas_malformadas", T.LongType()),
])

# Value domains of generated sample data.
PRODUCTS = ["AUTO", "VIDA", "HOGAR"]
POLICY_STATES = ["ACTIVA", "CANCELADA"]
REGIONS = ["CDMX", "GDL", "MTY"]
CLAIM_TYPES = ["CHOQUE", "ROBO", "INCENDIO"]
CLAIM_STATES = ["PENDIENTE", "APROBADO", "RECHAZADO"]
