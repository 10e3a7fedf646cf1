"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

The SQL runs over views named like the archive tables (``archive_metadata``,
``esm_flatfile``, ``knet_flatfile``, ``knet_sites``, ``nga_flatfile``) and is
used by the tests to check the Spark jobs against an independent engine.
"""

COUNT_EVENTS = """
WITH per AS (
  SELECT dataset, CAST(count(DISTINCT event_id) AS BIGINT) AS n_events
  FROM archive_metadata WHERE event_id IS NOT NULL GROUP BY dataset)
SELECT dataset, n_events FROM per
UNION ALL SELECT 'total', CAST(coalesce(sum(n_events), 0) AS BIGINT) FROM per
"""

CROSS_DATASET_EVENTS = """
SELECT event_id, CAST(count(DISTINCT dataset) AS BIGINT) AS n_datasets,
       CAST(count(*) AS BIGINT) AS n_records, list_sort(list(DISTINCT dataset)) AS datasets
FROM archive_metadata WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(DISTINCT dataset) >= 2
"""

TOP_STATIONS = """
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, station_id) AS BIGINT) AS rank,
       station_id, n_records, n_events
FROM (SELECT station_id, CAST(count(*) AS BIGINT) AS n_records,
             CAST(count(DISTINCT event_id) AS BIGINT) AS n_events
      FROM archive_metadata WHERE station_id IS NOT NULL GROUP BY station_id)
ORDER BY n_records DESC, station_id LIMIT 20
"""

RECORDS_ROLLUP = """
SELECT CASE grouping(dataset, year) WHEN 0 THEN 'dataset_year' WHEN 1 THEN 'dataset' ELSE 'total' END AS level,
       dataset, year, CAST(count(*) AS BIGINT) AS n_records, CAST(count(DISTINCT event_id) AS BIGINT) AS n_events
FROM (SELECT dataset, CAST(year(origin_time) AS BIGINT) AS year, event_id FROM archive_metadata)
GROUP BY ROLLUP (dataset, year)
"""

EVENT_STATION_SUMMARY = """
WITH ev AS (
  SELECT dataset, event_id, first(event_latitude ORDER BY id) AS event_latitude,
         first(event_longitude ORDER BY id) AS event_longitude, first(magnitude ORDER BY id) AS magnitude
  FROM archive_metadata WHERE event_id IS NOT NULL GROUP BY dataset, event_id),
st AS (
  SELECT dataset, event_id, station_id, first(station_latitude ORDER BY id) AS station_latitude,
         first(station_longitude ORDER BY id) AS station_longitude,
         CAST(sum(coalesce(length(available_components), 0)) AS BIGINT) AS n_waveforms
  FROM archive_metadata WHERE event_id IS NOT NULL AND station_id IS NOT NULL
  GROUP BY dataset, event_id, station_id)
SELECT st.dataset, st.event_id, st.station_id, ev.event_latitude, ev.event_longitude, ev.magnitude,
       st.station_latitude, st.station_longitude, st.n_waveforms
FROM st JOIN ev USING (dataset, event_id)
"""

ORACLES = {
    "count_events": COUNT_EVENTS,
    "cross_dataset_events": CROSS_DATASET_EVENTS,
    "top_stations": TOP_STATIONS,
    "records_rollup": RECORDS_ROLLUP,
    "event_station_summary": EVENT_STATION_SUMMARY,
}

ASSIGN_RECORD_IDS = """
SELECT dataset, id, event_id, station_id,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY event_id NULLS FIRST,
                               station_id NULLS FIRST, id) AS BIGINT) AS new_id
FROM archive_metadata
"""

CHECK_MANDATORY = """
WITH m AS (
  SELECT dataset, id, [
    CASE WHEN epicentral_distance IS NULL OR (NOT isfinite(epicentral_distance) AND NOT isinf(epicentral_distance)) THEN 'epicentral_distance' END,
    CASE WHEN event_id IS NULL THEN 'event_id' END,
    CASE WHEN origin_time IS NULL THEN 'origin_time' END,
    CASE WHEN origin_time_resolution IS NULL THEN 'origin_time_resolution' END,
    CASE WHEN event_latitude IS NULL OR (NOT isfinite(event_latitude) AND NOT isinf(event_latitude)) THEN 'event_latitude' END,
    CASE WHEN event_longitude IS NULL OR (NOT isfinite(event_longitude) AND NOT isinf(event_longitude)) THEN 'event_longitude' END,
    CASE WHEN magnitude IS NULL OR (NOT isfinite(magnitude) AND NOT isinf(magnitude)) THEN 'magnitude' END,
    CASE WHEN event_depth IS NULL OR (NOT isfinite(event_depth) AND NOT isinf(event_depth)) THEN 'event_depth' END,
    CASE WHEN station_id IS NULL THEN 'station_id' END,
    CASE WHEN station_latitude IS NULL OR (NOT isfinite(station_latitude) AND NOT isinf(station_latitude)) THEN 'station_latitude' END,
    CASE WHEN station_longitude IS NULL OR (NOT isfinite(station_longitude) AND NOT isinf(station_longitude)) THEN 'station_longitude' END,
    CASE WHEN available_components IS NULL THEN 'available_components' END,
    CASE WHEN sampling_rate IS NULL THEN 'sampling_rate' END] AS f
  FROM archive_metadata),
c AS (SELECT dataset, id, list_filter(f, lambda x: x IS NOT NULL) AS f FROM m)
SELECT dataset, id, f[1] AS field, CAST(len(f) AS BIGINT) AS n_missing FROM c WHERE len(f) > 0
"""

CHECK_DOMAINS = """
WITH c AS (
  SELECT dataset, id, coalesce(
    CASE WHEN origin_time_resolution NOT IN ('Y','M','D','H','m','s') THEN {'field': 'origin_time_resolution', 'value': origin_time_resolution} END,
    CASE WHEN magnitude_type NOT IN ('ML','mb','Ms','Mw','MJ','MD','Md','MV','Mv') THEN {'field': 'magnitude_type', 'value': magnitude_type} END,
    CASE WHEN fault_type NOT IN ('Strike-Slip','Normal','Reverse','Reverse-Oblique','Normal-Oblique') THEN {'field': 'fault_type', 'value': fault_type} END,
    CASE WHEN region NOT IN (0,1,2,3,4,5) THEN {'field': 'region', 'value': CAST(region AS VARCHAR)} END,
    CASE WHEN filter_type NOT IN ('O','A','C') THEN {'field': 'filter_type', 'value': filter_type} END,
    CASE WHEN available_components NOT IN ('H','HH','HV','V','HHV') THEN {'field': 'available_components', 'value': available_components} END
  ) AS v FROM archive_metadata)
SELECT dataset, id, v.field AS field, v.value AS value FROM c WHERE v IS NOT NULL
"""

NGA_DUPLICATE_RSN = """
WITH r AS (SELECT TRY_CAST(trim(record_sequence_number) AS DOUBLE) AS d FROM nga_flatfile)
SELECT CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS rsn, CAST(count(*) AS BIGINT) AS n
FROM r GROUP BY 1 HAVING count(*) > 1
"""

ESM_STATION_IDS = """
SELECT event_id, network_code || '.' || station_code || '.' || coalesce(location_code, '') || '.' || instrument_code AS station_id
FROM esm_flatfile
WHERE trim(event_id, ' ') <> '' AND trim(network_code, ' ') <> '' AND trim(station_code, ' ') <> ''
  AND trim(instrument_code, ' ') <> ''
"""

CATALOG_DUPLICATE_KEYS = """
SELECT 'esm' AS source, event_id, station_id, CAST(count(*) AS BIGINT) AS n
FROM (""" + ESM_STATION_IDS + """) GROUP BY event_id, station_id HAVING count(*) >= 2
UNION ALL
SELECT 'knet', eq_code, station_code, CAST(count(*) AS BIGINT)
FROM knet_flatfile WHERE trim(eq_code, ' ') <> '' AND trim(station_code, ' ') <> ''
GROUP BY eq_code, station_code HAVING count(*) >= 2
"""

KNET_SITE_FLAGS = """
SELECT coalesce(bool_or(coalesce(trim(vs30_measured, ' ') = '1', false)), false) AS has_measured,
       coalesce(bool_or(NOT coalesce(trim(vs30_measured, ' ') = '1', false)), false) AS has_inferred,
       coalesce(bool_or(coalesce(trim(vs30_measured, ' ') = '1', false)), false)
         AND coalesce(bool_or(NOT coalesce(trim(vs30_measured, ' ') = '1', false)), false) AS valid
FROM knet_sites
"""

ORACLES.update({
    "assign_record_ids": ASSIGN_RECORD_IDS,
    "check_mandatory": CHECK_MANDATORY,
    "check_domains": CHECK_DOMAINS,
    "nga_duplicate_rsn": NGA_DUPLICATE_RSN,
    "esm_station_ids": ESM_STATION_IDS,
    "catalog_duplicate_keys": CATALOG_DUPLICATE_KEYS,
    "knet_site_flags": KNET_SITE_FLAGS,
})

# A catalog cell as a number: NULL when blank, a missing-value token, not a number, or NaN.
_NUM = ("CASE WHEN trim({c}, ' ') IN ('', 'NA', 'N/A', 'NaN', 'null') THEN NULL "
        "ELSE nullif(TRY_CAST(trim({c}, ' ') AS DOUBLE), 'NaN'::DOUBLE) END")
_PRESENT = "(trim({c}, ' ') NOT IN ('', 'NA', 'N/A', 'NaN', 'null'))"
_ESM_KEYED = ("FROM esm_flatfile WHERE trim(event_id, ' ') <> '' AND trim(network_code, ' ') <> '' "
              "AND trim(station_code, ' ') <> '' AND trim(instrument_code, ' ') <> ''")
_SID = "network_code || '.' || station_code || '.' || coalesce(location_code, '') || '.' || instrument_code"

ESM_MAGNITUDE = f"""
SELECT event_id, {_SID} AS station_id,
       coalesce({_NUM.format(c='EMEC_Mw')}, {_NUM.format(c='Mw')}, {_NUM.format(c='Ms')},
                {_NUM.format(c='ML')}) AS magnitude,
       CASE WHEN {_NUM.format(c='EMEC_Mw')} IS NOT NULL THEN 'Mw'
            WHEN {_NUM.format(c='Mw')} IS NOT NULL THEN 'Mw'
            WHEN {_NUM.format(c='Ms')} IS NOT NULL THEN 'Ms'
            WHEN {_NUM.format(c='ML')} IS NOT NULL THEN 'ML' END AS magnitude_type
{_ESM_KEYED}
"""

ESM_FAULT_VS30 = f"""
SELECT event_id, {_SID} AS station_id,
       CASE fm_type_code WHEN 'SS' THEN 'Strike-Slip' WHEN 'NF' THEN 'Normal'
                         WHEN 'TF' THEN 'Reverse' WHEN 'O' THEN 'Normal-Oblique' END AS fault_type,
       coalesce({_NUM.format(c='vs30_m_sec')}, {_NUM.format(c='vs30_m_sec_WA')}) AS vs30,
       CASE WHEN {_NUM.format(c='vs30_m_sec')} IS NOT NULL THEN true
            WHEN {_NUM.format(c='vs30_m_sec_WA')} IS NOT NULL THEN false
            ELSE coalesce({_PRESENT.format(c='vs30_meas_type')}, false) END AS vs30measured
{_ESM_KEYED}
"""

KNET_SITE_ENRICHMENT = f"""
WITH codes AS (SELECT DISTINCT station_code FROM knet_flatfile WHERE trim(station_code, ' ') <> ''),
latest AS (SELECT site_code, arg_max(vs30, row_no) AS vs30, arg_max(vs30_inferred, row_no) AS vs30_inferred,
                  arg_max(vs30_measured, row_no) AS vs30_measured, arg_max(zp1_0, row_no) AS zp1_0,
                  arg_max(zp2_5, row_no) AS zp2_5, count(*) AS n
           FROM (SELECT * FROM knet_sites WHERE site_code IN (SELECT station_code FROM codes)
                 QUALIFY row_number() OVER (PARTITION BY site_code ORDER BY row_no DESC) = 1)
           GROUP BY site_code)
SELECT c.station_code,
       CASE WHEN coalesce(trim(l.vs30_measured, ' ') = '1', false) THEN {_NUM.format(c='l.vs30')}
            ELSE {_NUM.format(c='l.vs30_inferred')} END AS vs30,
       coalesce(trim(l.vs30_measured, ' ') = '1', false) AS vs30measured,
       {_NUM.format(c='l.zp1_0')} AS z1, {_NUM.format(c='l.zp2_5')} AS z2pt5
FROM codes c LEFT JOIN latest l ON l.site_code = c.station_code
"""

ORACLES.update({
    "esm_magnitude": ESM_MAGNITUDE,
    "esm_fault_vs30": ESM_FAULT_VS30,
    "knet_site_enrichment": KNET_SITE_ENRICHMENT,
})

# A catalog cell as a whole number ('1015.0' counts), NULL otherwise.
_WHOLE = ("CASE WHEN {n} = floor({n}) AND abs({n}) < 9e18 THEN CAST({n} AS BIGINT) END")

NGA_ORIGIN_TIME = f"""
WITH p AS (
  SELECT {_WHOLE.format(n=_NUM.format(c='record_sequence_number'))} AS rsn,
         {_WHOLE.format(n=_NUM.format(c='eq_year'))} AS y,
         {_WHOLE.format(n=_NUM.format(c='mody'))} AS mody,
         {_WHOLE.format(n=_NUM.format(c='hrmn'))} AS hrmn
  FROM nga_flatfile),
t AS (
  SELECT rsn, hrmn = -999 AS no_time,
         CASE WHEN y IS NOT NULL AND mody IS NOT NULL AND mody <> -999 AND mody >= 0
                   AND (hrmn = -999 OR (hrmn >= 0 AND hrmn % 100 < 60))
              THEN TRY(make_timestamp(y, mody // 100, mody % 100,
                                      CASE WHEN hrmn = -999 THEN 0 ELSE hrmn // 100 END,
                                      CASE WHEN hrmn = -999 THEN 0 ELSE hrmn % 100 END, 0.0))
         END AS ts
  FROM p)
SELECT rsn, ts AS origin_time,
       CASE WHEN ts IS NULL THEN NULL WHEN no_time THEN 'D' ELSE 'm' END AS origin_time_resolution,
       CASE WHEN ts IS NULL THEN 'bad_source_value' END AS error
FROM t
"""

ORACLES["nga_origin_time"] = NGA_ORIGIN_TIME


def _corner(code: str, suffix: str) -> str:
    """The value of the last channel among U, V, W whose code is ``code``."""
    branches = " ".join(f"WHEN trim({ch}_channel_code, ' ') = '{code}' THEN {_NUM.format(c=f'{ch}_{suffix}')}"
                        for ch in ("W", "V", "U"))
    return f"CASE {branches} END"


ESM_CORNER_FREQUENCIES = f"""
SELECT event_id, {_SID} AS station_id,
       {_corner('N', 'hp')} AS lower_cutoff_frequency_h1, {_corner('E', 'hp')} AS lower_cutoff_frequency_h2,
       {_corner('N', 'lp')} AS upper_cutoff_frequency_h1, {_corner('E', 'lp')} AS upper_cutoff_frequency_h2,
       {_corner('N', 'hp')} AS lowest_usable_frequency_h1, {_corner('E', 'hp')} AS lowest_usable_frequency_h2
{_ESM_KEYED}
"""

ORACLES["esm_corner_frequencies"] = ESM_CORNER_FREQUENCIES

# ISO date-time accepted by the catalog parsers: 'T' or space, optional fraction.
_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

ESM_CATALOG_PGA_TIME = f"""
WITH k AS (
  SELECT event_id, {_SID} AS station_id, {_NUM.format(c='rotD50_pga')} AS pga,
         CASE WHEN regexp_full_match(trim(event_time, ' '), '{_ISO}')
              THEN TRY_CAST(replace(trim(event_time, ' '), 'T', ' ') AS TIMESTAMP) END AS ot,
         coalesce({_PRESENT.format(c='event_time')}, false) AS present
  {_ESM_KEYED})
SELECT event_id, station_id, abs(pga) / 100.0 AS PGA, ot AS origin_time,
       CASE WHEN ot IS NOT NULL THEN 's' END AS origin_time_resolution,
       CASE WHEN present AND ot IS NULL THEN 'bad_source_value' END AS error
FROM k
"""

ORACLES["esm_catalog_pga_time"] = ESM_CATALOG_PGA_TIME
