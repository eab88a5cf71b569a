"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant computes one query's result over the input tables registered as
views under their own names. They use direct range joins and ordered window
scans, so they check the binned joins and bucketed merges of the Spark plans
independently. The tests run them with DuckDB and compare results.
"""

from __future__ import annotations

_CANONICAL = ", ".join(f"'chr{c}'" for c in [*range(1, 23), "X", "Y"])


def _island_scan(source: str, keys: str, start: str, end: str) -> str:
    """Label each row of ``source`` with the start of its merged island.

    Range frames on the start make rows with equal starts share one flag and
    one label, so the result does not depend on how ties are ordered.
    """
    return f"""
island_flags AS (
  SELECT *, coalesce({start} > max({end}) OVER (PARTITION BY {keys} ORDER BY {start}
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_new
  FROM {source}),
labelled AS (
  SELECT *, max(CASE WHEN is_new THEN {start} END) OVER (PARTITION BY {keys} ORDER BY {start}
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS isl
  FROM island_flags)"""

_NORMALIZED_CALLS = f"""
norm AS (
  SELECT *,
    'chr' || upper(regexp_replace(regexp_replace(Chr, '^\\s+|\\s+$', '', 'g'), '^(?i)chr', '')) AS nChr,
    upper(regexp_replace(Type, '^\\s+|\\s+$', '', 'g')) AS nType
  FROM cnv_calls),
valid AS (
  SELECT * FROM norm
  WHERE Start IS NOT NULL AND "End" IS NOT NULL AND Start >= 1 AND Start <= "End"
    AND nChr IN ({_CANONICAL}) AND nType IN ('DEL', 'DUP')),
variants AS (
  SELECT nChr AS Chr, Start, "End", nType AS Type,
         nChr || '_' || Start || '_' || "End" || '_' || nType AS CNV_ID
  FROM valid GROUP BY ALL)"""

_MERGED_REGIONS = f"""
sel AS (
  SELECT GenomeVersion, Chr, Start, "End" FROM genome_regions
  WHERE Region = 'problematic_regions' AND Chr IN ({_CANONICAL})),
{_island_scan("sel", "GenomeVersion, Chr", "Start", '"End"')},
merged AS (
  SELECT GenomeVersion, Chr, min(Start) AS Start, max("End") AS "End" FROM labelled
  GROUP BY GenomeVersion, Chr, isl)"""

VALID_CALLS_SQL = f"""
WITH {_NORMALIZED_CALLS}
SELECT nChr || '_' || Start || '_' || "End" || '_' || nType AS CNV_ID, SampleID, nChr AS Chr,
       Start, "End", nType AS Type, Two_Algorithm_Overlap, Score, NumProbes, Caller, Batch,
       called_at, Flags
FROM valid"""

REJECTED_CALLS_SQL = f"""
WITH {_NORMALIZED_CALLS}
SELECT SampleID, Chr, Start, "End", Type, Two_Algorithm_Overlap, Score, NumProbes, Caller, Batch,
       called_at, Flags,
       CASE WHEN Start IS NULL OR "End" IS NULL THEN 'missing_coordinate'
            WHEN Start < 1 OR Start > "End" THEN 'bad_coordinates'
            WHEN nChr IS NULL OR nChr NOT IN ({_CANONICAL}) THEN 'bad_contig'
            ELSE 'bad_type' END AS reason
FROM norm
WHERE NOT (Start IS NOT NULL AND "End" IS NOT NULL AND Start >= 1 AND Start <= "End"
           AND coalesce(nChr IN ({_CANONICAL}), false) AND coalesce(nType IN ('DEL', 'DUP'), false))"""

UNIQUE_VARIANTS_SQL = f"""
WITH {_NORMALIZED_CALLS}
SELECT nChr AS Chr, Start, "End", nType AS Type, '.' AS Strand,
       nChr || '_' || Start || '_' || "End" || '_' || nType AS CNV_ID,
       count(*) AS n_calls, count(DISTINCT SampleID) AS n_samples
FROM valid GROUP BY nChr, Start, "End", nType"""

REPEATED_CALL_ROWS_SQL = """
SELECT SampleID, Chr, Start, "End", Type, Two_Algorithm_Overlap, Score, NumProbes, Caller, Batch,
       called_at, Flags, count(*) AS copies
FROM cnv_calls GROUP BY ALL HAVING count(*) > 1"""

MERGED_PROBLEM_REGIONS_SQL = f"""
WITH {_MERGED_REGIONS}
SELECT GenomeVersion, Chr, Start, "End" FROM merged"""

VARIANT_REGION_COVERAGE_SQL = f"""
WITH {_NORMALIZED_CALLS}, {_MERGED_REGIONS},
shares AS (
  SELECT v.CNV_ID, sum(greatest(0, least(v."End", m."End") - greatest(v.Start, m.Start))) AS shared
  FROM variants v JOIN merged m
    ON m.GenomeVersion = 'GRCh38' AND m.Chr = v.Chr AND m.Start <= v."End" AND m."End" >= v.Start
  GROUP BY v.CNV_ID)
SELECT v.CNV_ID, CAST(coalesce(s.shared, 0) AS DOUBLE) / (v."End" - v.Start + 1)
       AS problematic_regions_Overlap
FROM variants v LEFT JOIN shares s ON s.CNV_ID = v.CNV_ID"""

REGION_OVERLAP_PAIRS_SQL = f"""
WITH {_NORMALIZED_CALLS}, {_MERGED_REGIONS},
pairs AS (
  SELECT v.CNV_ID, m.Start AS region_start, m."End" AS region_end,
         least(v."End", m."End") - greatest(v.Start, m.Start) AS shared
  FROM variants v JOIN merged m
    ON m.GenomeVersion = 'GRCh38' AND m.Chr = v.Chr AND m.Start <= v."End" AND m."End" >= v.Start
  WHERE least(v."End", m."End") - greatest(v.Start, m.Start) > 0)
SELECT v.CNV_ID, v.Chr, v.Start, v."End", p.region_start, p.region_end,
       CAST(coalesce(p.shared, 0) AS BIGINT) AS shared
FROM variants v LEFT JOIN pairs p ON p.CNV_ID = v.CNV_ID"""

CNV_DB_SQL = f"""
WITH {_NORMALIZED_CALLS}, {_MERGED_REGIONS},
shares AS (
  SELECT v.CNV_ID, sum(greatest(0, least(v."End", m."End") - greatest(v.Start, m.Start))) AS shared
  FROM variants v JOIN merged m
    ON m.GenomeVersion = 'GRCh38' AND m.Chr = v.Chr AND m.Start <= v."End" AND m."End" >= v.Start
  GROUP BY v.CNV_ID)
SELECT nChr || '_' || c.Start || '_' || c."End" || '_' || nType AS CNV_ID, c.SampleID, nChr AS Chr,
       c.Start, c."End", nType AS Type, c.Two_Algorithm_Overlap, c.Score, c.NumProbes, c.Caller,
       c.Batch, c.called_at, c.Flags,
       CAST(coalesce(s.shared, 0) AS DOUBLE) / (c."End" - c.Start + 1) AS problematic_regions_Overlap
FROM valid c LEFT JOIN shares s ON s.CNV_ID = nChr || '_' || c.Start || '_' || c."End" || '_' || nType"""

CALLS_BY_CHROMOSOME_SQL = f"""
WITH {_NORMALIZED_CALLS},
lens AS (
  SELECT nChr AS Chr, nType AS Type, SampleID, "End" - Start + 1 AS len,
         row_number() OVER (PARTITION BY nChr, nType ORDER BY "End" - Start + 1) AS pos,
         count(*) OVER (PARTITION BY nChr, nType) AS n
  FROM valid)
SELECT Chr, Type, count(*) AS n_calls, count(DISTINCT SampleID) AS n_samples,
       CAST(sum(len) AS BIGINT) AS total_bases,
       max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN len END) AS median_length
FROM lens GROUP BY Chr, Type"""

FREQUENT_VARIANTS_SQL = f"""
WITH {_NORMALIZED_CALLS},
counts AS (
  SELECT nChr || '_' || Start || '_' || "End" || '_' || nType AS CNV_ID, count(*) AS c
  FROM valid GROUP BY 1),
total AS (SELECT count(*) AS n FROM valid)
SELECT CNV_ID, c AS approx_calls, c / n AS share FROM counts, total WHERE c >= 0.001 * n"""

CNV_REGIONS_SQL = f"""
WITH {_NORMALIZED_CALLS},
src AS (SELECT nChr AS Chr, nType AS Type, Start, "End", SampleID FROM valid),
{_island_scan("src", "Chr, Type", "Start", '"End"')}
SELECT Chr, Type, min(Start) AS Start, max("End") AS "End", count(*) AS n_calls,
       count(DISTINCT SampleID) AS n_samples, count(DISTINCT (Start, "End")) AS n_variants
FROM labelled GROUP BY Chr, Type, isl"""

SAMPLE_GENOME_ALTERED_SQL = f"""
WITH {_NORMALIZED_CALLS},
src AS (SELECT SampleID, nType AS Type, nChr AS Chr, Start, "End" FROM valid),
{_island_scan("src", "SampleID, Type, Chr", "Start", '"End"')},
islands AS (
  SELECT SampleID, Type, max("End") - min(Start) + 1 AS len FROM labelled GROUP BY SampleID, Type, Chr, isl),
bases AS (SELECT SampleID, Type, CAST(sum(len) AS BIGINT) AS bases FROM islands GROUP BY ALL)
SELECT c.SampleID, c.Type, c.n_calls, b.bases, c.longest
FROM (SELECT SampleID, nType AS Type, count(*) AS n_calls, max("End" - Start + 1) AS longest
      FROM valid GROUP BY ALL) c
JOIN bases b ON b.SampleID = c.SampleID AND b.Type = c.Type"""

CONSTRAINT_UNIVERSE_SQL = """
SELECT gene_id, gene, transcript, TRY_CAST(trim(lof_oe_ci_upper) AS DOUBLE) AS LOEUF
FROM constraint_metrics WHERE coalesce(canonical, false) AND gene_id LIKE 'ENS%'"""

LOEUF_WINDOWS_SQL = """
WITH u AS (
  SELECT gene_id, transcript, TRY_CAST(trim(lof_oe_ci_upper) AS DOUBLE) AS LOEUF
  FROM constraint_metrics WHERE coalesce(canonical, false) AND gene_id LIKE 'ENS%'),
r AS (SELECT *, row_number() OVER (ORDER BY LOEUF ASC NULLS LAST, gene_id, transcript) AS rank FROM u)
SELECT rank, gene_id, transcript, LOEUF,
       CAST(round_even(CAST(rank - 1 AS DECIMAL(18, 3)) / 1000 + 1, 0) AS INTEGER) AS window_id
FROM r"""

GENE_SET_MEMBERS_SQL = """
WITH items AS (
  SELECT rCNV_ID, 'GRCh37' AS build, trim(unnest(string_split(geneset_GRCh37, ','))) AS Gene_ID
  FROM gene_sets WHERE geneset_GRCh37 IS NOT NULL
  UNION ALL
  SELECT rCNV_ID, 'GRCh38' AS build, trim(unnest(string_split(geneset_GRCh38, ','))) AS Gene_ID
  FROM gene_sets WHERE geneset_GRCh38 IS NOT NULL),
members AS (SELECT DISTINCT * FROM items WHERE Gene_ID <> '')
SELECT rCNV_ID, build, Gene_ID, count(*) OVER (PARTITION BY rCNV_ID, build) AS set_size FROM members"""

TELOMERE_REGIONS_SQL = """
SELECT chrom AS Chr, chromStart AS Start, chromEnd AS "End", 'telomere' AS Region, build AS GenomeVersion
FROM region_tracks WHERE track = 'gap' AND type = 'telomere'"""

PROBLEM_TRACK_UNION_SQL = """
SELECT chrom AS Chr, chromStart AS Start, chromEnd AS "End", 'problematic_regions' AS Region,
       build AS GenomeVersion
FROM region_tracks WHERE track IN ('exclusion_list', 'low_mappability', 'false_duplication')"""

SEGDUP_REGIONS_SQL = f"""
WITH sel AS (SELECT build, chrom, chromStart AS s, chromEnd AS e FROM region_tracks WHERE track = 'segdups'),
{_island_scan("sel", "build, chrom", "s", "e")}
SELECT chrom AS Chr, min(s) AS Start, max(e) AS "End", 'segmentaldup' AS Region, build AS GenomeVersion
FROM labelled WHERE chrom IN ({_CANONICAL}) GROUP BY build, chrom, isl"""

CENTROMERE_REGIONS_SQL = f"""
WITH sel AS (SELECT build, chrom, chromStart AS s, chromEnd AS e FROM region_tracks
             WHERE track = 'cytoband' AND gieStain = 'acen' AND chrom IN ({_CANONICAL})),
{_island_scan("sel", "build, chrom", "s", "e")}
SELECT chrom AS Chr, min(s) AS Start, max(e) AS "End", 'centromere' AS Region, build AS GenomeVersion
FROM labelled GROUP BY build, chrom, isl"""

RCNV_LOCI_PARSED_SQL = """
WITH c AS (
  SELECT rCNV_ID,
    replace(regexp_replace(regexp_replace(GRCh37, '^\\s+|\\s+$', '', 'g'), '^(?i)chr', ''), ',', '') AS l37,
    replace(regexp_replace(regexp_replace(GRCh38, '^\\s+|\\s+$', '', 'g'), '^(?i)chr', ''), ',', '') AS l38
  FROM rcnv_loci),
p AS (
  SELECT rCNV_ID,
    CASE WHEN regexp_full_match(l37, '[^:\\s]+:\\d+-\\d+') THEN l37 END AS k37,
    CASE WHEN regexp_full_match(l38, '[^:\\s]+:\\d+-\\d+') THEN l38 END AS k38
  FROM c)
SELECT rCNV_ID,
  regexp_extract(k37, '^([^:]+):', 1) AS Chr37,
  CAST(regexp_extract(k37, ':(\\d+)-', 1) AS BIGINT) AS Start37,
  CAST(regexp_extract(k37, '-(\\d+)$', 1) AS BIGINT) AS End37,
  regexp_extract(k38, '^([^:]+):', 1) AS Chr38,
  CAST(regexp_extract(k38, ':(\\d+)-', 1) AS BIGINT) AS Start38,
  CAST(regexp_extract(k38, '-(\\d+)$', 1) AS BIGINT) AS End38
FROM p"""

TRANSCRIPT_PROBLEM_OVERLAP_SQL = f"""
WITH {_MERGED_REGIONS},
t AS (
  SELECT 'chr' || seqname AS Chr, start AS s, "end" AS e,
         regexp_extract(attribute, '(?:^|;)\\s*transcript_id\\s+"([^"]*)"', 1) AS Transcript_ID
  FROM gene_models WHERE build = 'GRCh38' AND feature = 'transcript'),
sh AS (
  SELECT t.Transcript_ID, sum(greatest(0, least(t.e, m."End") - greatest(t.s - 1, m.Start))) AS shared
  FROM t JOIN merged m ON m.GenomeVersion = 'GRCh38' AND m.Chr = t.Chr AND m.Start <= t.e AND m."End" >= t.s
  GROUP BY t.Transcript_ID)
SELECT t.Transcript_ID, CAST(coalesce(sh.shared, 0) AS DOUBLE) / (t.e - t.s + 1)
       AS Transcript_problematic_regions_Overlap
FROM t LEFT JOIN sh ON sh.Transcript_ID = t.Transcript_ID"""


def _attr(key: str, col: str = "attribute") -> str:
    return f"""regexp_extract({col}, '(?:^|;)\\s*{key}\\s+"([^"]*)"', 1)"""


_TRANSCRIPTS = f"""
tx AS (
  SELECT build, seqname AS Chr, start AS tS, "end" AS tE, strand AS Strand,
         {_attr("transcript_id")} AS Transcript_ID, {_attr("gene_id")} AS Gene_ID,
         {_attr("gene_name")} AS Gene_Name, {_attr("transcript_biotype")} AS BIOTYPE,
         {_attr("transcript_source")} AS Transcript_source,
         regexp_matches(attribute, '(?:^|;)\\s*tag\\s+"Ensembl_canonical"') AS CANONICAL,
         regexp_matches(attribute, '(?:^|;)\\s*tag\\s+"MANE_Select"') AS MANE
  FROM gene_models WHERE feature = 'transcript')"""

_CATALOG = f"""
{_TRANSCRIPTS},
exon_n AS (
  SELECT {_attr("transcript_id")} AS Transcript_ID, count(*) AS n
  FROM gene_models WHERE build = 'GRCh38' AND feature = 'exon' GROUP BY 1),
tx_iv AS (SELECT DISTINCT Chr, tS, tE FROM tx WHERE build = 'GRCh38'),
tx_cov AS (
  SELECT t.Chr, t.tS, t.tE, sum(greatest(0, least(t.tE, m."End") - greatest(t.tS - 1, m.Start))) AS shared
  FROM tx_iv t JOIN merged m
    ON m.GenomeVersion = 'GRCh38' AND m.Chr = 'chr' || t.Chr AND m.Start <= t.tE AND m."End" >= t.tS
  GROUP BY ALL),
catalog AS (
  SELECT t.Chr, t.tS AS Start, t.tE AS Stop, t.Gene_ID, t.Gene_Name, t.Transcript_ID,
         t.BIOTYPE AS Transcript_biotype, t.Transcript_source, coalesce(e.n, 0) AS Exon_count,
         CAST(coalesce(c.shared, 0) AS DOUBLE) / (t.tE - t.tS + 1) AS Transcript_problematic_regions_Overlap
  FROM tx t LEFT JOIN exon_n e ON e.Transcript_ID = t.Transcript_ID
  LEFT JOIN tx_cov c ON c.Chr = t.Chr AND c.tS = t.tS AND c.tE = t.tE
  WHERE t.build = 'GRCh38')"""

TRANSCRIPT_CATALOG_SQL = f"""
WITH {_MERGED_REGIONS}, {_CATALOG}
SELECT * FROM catalog"""

TRANSCRIPT_HITS_SQL = f"""
WITH {_NORMALIZED_CALLS}, {_TRANSCRIPTS},
v AS (SELECT * FROM variants WHERE "End" - Start + 1 <= 100000000),
h AS (
  SELECT v.CNV_ID, t.Transcript_ID, t.Gene_ID, t.Gene_Name, t.BIOTYPE, t.CANONICAL, t.MANE, t.Strand,
         greatest(0, least(v."End", t.tE) - greatest(v.Start, t.tS) + 1) AS overlap_bp, t.tS, t.tE
  FROM v JOIN tx t ON t.build = 'GRCh38' AND 'chr' || t.Chr = v.Chr
   AND v.Start <= t.tE + 5000 AND v."End" >= t.tS - 5000)
SELECT CNV_ID, Transcript_ID, Gene_ID, Gene_Name, BIOTYPE, CANONICAL, MANE, Strand, overlap_bp,
       CASE WHEN overlap_bp > 0 THEN round(100.0 * overlap_bp / (tE - tS + 1), 2) END AS OverlapPC
FROM h
UNION ALL
SELECT CNV_ID, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 0, NULL
FROM v WHERE CNV_ID NOT IN (SELECT CNV_ID FROM h)"""

_AF38 = ["AF_nfe", "AF_afr", "AF_amr", "AF_fin", "AF_sas", "AF_eas", "AF_asj"]
_AF37 = ["AFR_AF", "AMR_AF", "EAS_AF", "EUR_AF"]


def _af_entries(keys: list[str]) -> str:
    items = ", ".join(
        f"{{'key': '{k}', 'value': TRY_CAST(trim(CASE WHEN regexp_matches(INFO, '(?:^|;){k}=') "
        f"THEN regexp_extract(INFO, '(?:^|;){k}=([^;]*)', 1) END) AS DOUBLE)}}" for k in keys)
    return f"map_from_entries(list_filter([{items}], lambda x: x.value IS NOT NULL))"


_SITES = f"""
sites AS (
  SELECT ID, build, CASE WHEN CHROM LIKE 'chr%' THEN CHROM ELSE 'chr' || CHROM END AS Chr,
         POS AS Start, TRY_CAST(regexp_extract(INFO, '(?:^|;)END=([^;]*)', 1) AS BIGINT) AS "End",
         regexp_extract(INFO, '(?:^|;)SVTYPE=([^;]*)', 1) AS Type, FILTER,
         CASE WHEN build = 'GRCh38' THEN {_af_entries(_AF38)}
              WHEN build = 'GRCh37' THEN {_af_entries(_AF37)} END AS af
  FROM sv_sites WHERE regexp_extract(INFO, '(?:^|;)SVTYPE=([^;]*)', 1) IN ('DEL', 'DUP'))"""

SV_SITES_PARSED_SQL = f"""
WITH {_SITES}
SELECT * FROM sites"""

_MATCHES = f"""
{_SITES},
matches AS (
  SELECT v.CNV_ID, s.ID, least(v."End", s."End") - greatest(v.Start, s.Start) + 1 AS shared, s.af,
         list_max(map_values(s.af)) AS max_af
  FROM variants v JOIN sites s
    ON s.build = 'GRCh38' AND s.Chr = v.Chr AND s.Type = v.Type AND s.Start <= v."End" AND s."End" >= v.Start
  WHERE 100 * (least(v."End", s."End") - greatest(v.Start, s.Start) + 1)
        >= 70 * greatest(v."End" - v.Start + 1, s."End" - s.Start + 1))"""

RECIPROCAL_MATCHES_SQL = f"""
WITH {_NORMALIZED_CALLS}, {_MATCHES}
SELECT * FROM matches"""

VARIANT_MAX_AF_SQL = f"""
WITH {_NORMALIZED_CALLS}, {_MATCHES}
SELECT v.CNV_ID, coalesce(max(m.max_af), 0.0) AS Gnomad_Max_AF, count(m.ID) AS n_sites
FROM variants v LEFT JOIN matches m ON m.CNV_ID = v.CNV_ID GROUP BY v.CNV_ID"""

_FREQ_COLS = [f"gnomad_AF_{p}" for p in ("nfe", "afr", "amr", "fin", "sas", "eas", "asj")]
_ANN_COLS = ["Location", "Allele", "Gene", "Feature", "Consequence", "BIOTYPE", "CANONICAL", "MANE",
             "EXON", "INTRON", "OverlapPC"] + _FREQ_COLS
_SINGLE = "^\\s*(\\d+)\\s*/\\s*(\\d+)\\s*$"
_SPAN = "^\\s*(\\d+)\\s*-\\s*(\\d+)\\s*/\\s*(\\d+)\\s*$"

_ANNOTATIONS = f"""
raw AS (SELECT {", ".join(f"nullif({c}, '-') AS {c}" for c in _ANN_COLS)} FROM raw_annotations),
ann AS (
  SELECT regexp_replace(Location || '_' || upper(substr(Allele, 1, 3)), '[:|\\-]', '_', 'g') AS CNV_ID,
         Location, upper(substr(Allele, 1, 3)) AS Allele, Gene AS Gene_ID, Feature AS Transcript_ID,
         string_split(Consequence, ',') AS Consequence, BIOTYPE,
         CASE WHEN Feature IS NULL THEN NULL ELSE coalesce(contains(CANONICAL, 'YES'), false) END AS CANONICAL,
         MANE, EXON, INTRON,
         CASE WHEN regexp_matches(EXON, '{_SINGLE}')
                   AND TRY_CAST(regexp_extract(EXON, '{_SINGLE}', 2) AS DOUBLE) <> 0
              THEN 1.0 / TRY_CAST(regexp_extract(EXON, '{_SINGLE}', 2) AS DOUBLE)
              WHEN regexp_matches(EXON, '{_SPAN}')
                   AND TRY_CAST(regexp_extract(EXON, '{_SPAN}', 3) AS DOUBLE) <> 0
              THEN (abs(TRY_CAST(regexp_extract(EXON, '{_SPAN}', 2) AS DOUBLE)
                        - TRY_CAST(regexp_extract(EXON, '{_SPAN}', 1) AS DOUBLE)) + 1)
                   / TRY_CAST(regexp_extract(EXON, '{_SPAN}', 3) AS DOUBLE)
              WHEN coalesce(contains(OverlapPC, '100'), false) THEN 1.0 END AS Exon_Overlap,
         TRY_CAST(trim(OverlapPC) AS DOUBLE) / 100 AS Transcript_Overlap,
         coalesce(greatest({", ".join(
             f"list_max(list_transform(string_split({c}, ','), lambda x: TRY_CAST(trim(x) AS DOUBLE)))"
             for c in _FREQ_COLS)}), 0.0) AS Gnomad_Max_AF
  FROM raw)"""

ANNOTATION_TABLE_SQL = f"""
WITH {_ANNOTATIONS}
SELECT * FROM ann"""

_GENE_DB = f"""
{_ANNOTATIONS}, {_CATALOG},
gene_db AS (
  SELECT a.*, TRY_CAST(trim(c.lof_oe_ci_upper) AS DOUBLE) AS LOEUF, k.Gene_Name,
         k.Start AS Transcript_Start, k.Stop AS Transcript_Stop, k.Exon_count,
         k.Transcript_problematic_regions_Overlap
  FROM ann a LEFT JOIN constraint_metrics c ON c.transcript = a.Transcript_ID
  LEFT JOIN (SELECT * FROM catalog QUALIFY row_number() OVER (PARTITION BY Transcript_ID
             ORDER BY Gene_Name, Start, Stop, Exon_count, Transcript_problematic_regions_Overlap) = 1) k
    ON k.Transcript_ID = a.Transcript_ID)"""

GENE_DB_SQL = f"""
WITH {_MERGED_REGIONS}, {_GENE_DB}
SELECT * FROM gene_db"""

_CNV_DB = f"""
shares AS (
  SELECT v.CNV_ID, sum(greatest(0, least(v."End", m."End") - greatest(v.Start, m.Start))) AS shared
  FROM variants v JOIN merged m
    ON m.GenomeVersion = 'GRCh38' AND m.Chr = v.Chr AND m.Start <= v."End" AND m."End" >= v.Start
  GROUP BY v.CNV_ID),
cnv_db AS (
  SELECT nChr || '_' || c.Start || '_' || c."End" || '_' || nType AS CNV_ID, c.SampleID, nChr AS Chr,
         c.Start, c."End", nType AS Type, c.Two_Algorithm_Overlap, c.Score, c.NumProbes, c.Caller,
         c.Batch, c.called_at, c.Flags,
         CAST(coalesce(s.shared, 0) AS DOUBLE) / (c."End" - c.Start + 1) AS problematic_regions_Overlap
  FROM valid c LEFT JOIN shares s ON s.CNV_ID = nChr || '_' || c.Start || '_' || c."End" || '_' || nType)"""

_FLAGGED = f"""
{_CNV_DB},
hits AS (
  SELECT CNV_ID, Gene_ID, min(Allele) AS Type FROM gene_db
  WHERE Exon_Overlap > 0 AND CANONICAL AND Gene_ID IS NOT NULL GROUP BY CNV_ID, Gene_ID),
members AS (
  SELECT DISTINCT rCNV_ID, trim(unnest(string_split(geneset_GRCh38, ','))) AS Gene_ID
  FROM gene_sets WHERE geneset_GRCh38 IS NOT NULL),
members2 AS (SELECT * FROM members WHERE Gene_ID <> ''),
sizes AS (SELECT rCNV_ID, count(*) AS set_size FROM members2 GROUP BY rCNV_ID),
set_hits AS (SELECT * FROM hits WHERE Gene_ID IN (SELECT Gene_ID FROM members2)),
per_cnv AS (SELECT CNV_ID, count(DISTINCT Gene_ID) AS total_genes_per_CNV, min(Type) AS Type
            FROM set_hits GROUP BY CNV_ID),
counts AS (
  SELECT h.CNV_ID, m.rCNV_ID, count(DISTINCT h.Gene_ID) AS matched_genes, any_value(z.set_size) AS set_size
  FROM set_hits h JOIN members2 m ON m.Gene_ID = h.Gene_ID JOIN sizes z ON z.rCNV_ID = m.rCNV_ID
  GROUP BY h.CNV_ID, m.rCNV_ID),
best AS (
  SELECT *, row_number() OVER (PARTITION BY CNV_ID ORDER BY set_size DESC, rCNV_ID) AS r
  FROM counts WHERE matched_genes = set_size),
full_matches AS (
  SELECT b.CNV_ID, b.rCNV_ID, p.Type, b.matched_genes, p.total_genes_per_CNV,
         b.set_size AS recurrent_total_genes
  FROM best b JOIN per_cnv p ON p.CNV_ID = b.CNV_ID WHERE r = 1),
flagged AS (
  SELECT c.*, f.rCNV_ID || '_' || lower(f.Type) AS rCNV_ID
  FROM cnv_db c LEFT JOIN full_matches f ON f.CNV_ID = c.CNV_ID),
rcnv_counts AS (
  SELECT l.rCNV_ID, count(DISTINCT f.SampleID) AS num_samples
  FROM (SELECT rCNV_ID || '_del' AS rCNV_ID FROM gene_sets UNION ALL
        SELECT rCNV_ID || '_dup' FROM gene_sets) l
  LEFT JOIN flagged f ON f.rCNV_ID = l.rCNV_ID GROUP BY l.rCNV_ID)"""

_ALL = f"WITH {_NORMALIZED_CALLS}, {_MERGED_REGIONS}, {_GENE_DB}, {_FLAGGED}"

GENE_SET_FULL_MATCHES_SQL = f"""
{_ALL}
SELECT * FROM full_matches"""

RECURRENT_FLAGGING_SQL = f"""
{_ALL}
SELECT * FROM flagged"""

RECURRENT_SAMPLE_COUNTS_SQL = f"""
{_ALL}
SELECT * FROM rcnv_counts"""

RCNV_CARRIER_RATES_SQL = f"""
{_ALL}
SELECT rCNV_ID, num_samples, (SELECT count(DISTINCT SampleID) FROM valid) AS cohort_samples,
       num_samples / (SELECT count(DISTINCT SampleID) FROM valid) AS rate
FROM rcnv_counts"""

_SAMPLE_GENE_HITS = """
sgh_join AS (
  SELECT c.SampleID, g.Gene_ID, c.CNV_ID, c.Type, c.Two_Algorithm_Overlap, c.problematic_regions_Overlap
  FROM cnv_db c JOIN (SELECT DISTINCT CNV_ID, Gene_ID FROM gene_db
                      WHERE Exon_Overlap > 0 AND Gene_ID IS NOT NULL) g ON g.CNV_ID = c.CNV_ID),
sgh AS (
  SELECT SampleID, Gene_ID, CNV_ID, Type, Two_Algorithm_Overlap, problematic_regions_Overlap FROM (
    SELECT *, row_number() OVER (PARTITION BY SampleID, Gene_ID
                                 ORDER BY Type, CNV_ID, Two_Algorithm_Overlap DESC NULLS LAST) AS r
    FROM sgh_join) WHERE r = 1),
universe AS (
  SELECT gene_id, gene, transcript, TRY_CAST(trim(lof_oe_ci_upper) AS DOUBLE) AS LOEUF
  FROM constraint_metrics WHERE coalesce(canonical, false) AND gene_id LIKE 'ENS%'),
n_hit AS (SELECT count(DISTINCT SampleID) AS N FROM sgh)"""

SAMPLE_GENE_HITS_SQL = f"""
{_ALL}, {_SAMPLE_GENE_HITS}
SELECT * FROM sgh"""

GENE_CARRIER_FREQUENCIES_SQL = f"""
{_ALL}, {_SAMPLE_GENE_HITS}
SELECT u.gene_id, u.transcript, u.LOEUF, t.cnv_type,
       (SELECT count(*) FROM sgh WHERE sgh.Gene_ID = u.gene_id AND sgh.Type = t.cnv_type) AS freq,
       (SELECT count(*) FROM sgh WHERE sgh.Gene_ID = u.gene_id AND sgh.Type = t.cnv_type)
         / (SELECT N FROM n_hit) * 1000 AS carriers_per_1000
FROM universe u, (SELECT 'DEL' AS cnv_type UNION ALL SELECT 'DUP') t"""

BURDEN_REPORT_SQL = f"""
{_ALL}, {_SAMPLE_GENE_HITS},
ranked AS (
  SELECT *, CAST(round_even(CAST(row_number() OVER (ORDER BY LOEUF ASC NULLS LAST, gene_id, transcript) - 1
                                 AS DECIMAL(18, 3)) / 1000 + 1, 0) AS INTEGER) AS window_id
  FROM universe),
strata AS (
  SELECT 'All CNVs' AS group_name, 'DEL' AS cnv_type, false AS q UNION ALL
  SELECT 'All CNVs', 'DUP', false UNION ALL
  SELECT 'Two_Algorithm_Overlap >= 0.5 ' || chr(10) || 'problematic_regions_Overlap < 0.5 ', 'DEL', true UNION ALL
  SELECT 'Two_Algorithm_Overlap >= 0.5 ' || chr(10) || 'problematic_regions_Overlap < 0.5 ', 'DUP', true),
cells AS (
  SELECT r.window_id, r.LOEUF, s.group_name, s.cnv_type,
         (SELECT count(*) FROM sgh WHERE sgh.Gene_ID = r.gene_id AND sgh.Type = s.cnv_type
            AND (NOT s.q OR (sgh.Two_Algorithm_Overlap >= 0.5 AND sgh.problematic_regions_Overlap < 0.5))) AS freq
  FROM ranked r, strata s)
SELECT window_id, avg(LOEUF) AS mean_loeuf, avg(freq / (SELECT N FROM n_hit) * 1000) AS mean_freq,
       stddev_samp(freq / (SELECT N FROM n_hit) * 1000) / sqrt(count(*)) AS sd_freq,
       count(*) AS n_genes, count(*) FILTER (WHERE freq = 0) AS n_zero_freq, group_name, cnv_type
FROM cells GROUP BY group_name, cnv_type, window_id"""

GENE_SET_MEMBER_CARRIERS_SQL = f"""
{_ALL}, {_SAMPLE_GENE_HITS}
SELECT m.rCNV_ID, m.Gene_ID, z.set_size,
       (SELECT count(*) FROM sgh WHERE sgh.Gene_ID = m.Gene_ID) AS carriers
FROM members2 m JOIN sizes z ON z.rCNV_ID = m.rCNV_ID"""

CNV_MOST_CONSTRAINED_GENE_SQL = f"""
WITH {_MERGED_REGIONS}, {_GENE_DB},
g AS (SELECT * FROM gene_db WHERE Exon_Overlap > 0 AND CANONICAL)
SELECT CNV_ID, count(DISTINCT Gene_ID) AS n_genes, min(LOEUF) AS min_loeuf,
       arg_min(Gene_ID, (LOEUF, Gene_ID IS NULL, Gene_ID)) FILTER (WHERE LOEUF IS NOT NULL) AS Gene_ID
FROM g GROUP BY CNV_ID"""

RARE_EXONIC_CALLS_SQL = f"""
{_ALL},
c AS (SELECT DISTINCT SampleID, CNV_ID, Type FROM cnv_db
      WHERE Two_Algorithm_Overlap >= 0.5 AND problematic_regions_Overlap < 0.5),
g AS (SELECT CNV_ID, Gene_ID, arg_min(Gene_Name, (LOEUF IS NULL, LOEUF, Gene_Name)) AS Gene_Name,
             min(LOEUF) AS LOEUF
      FROM gene_db WHERE Exon_Overlap > 0 AND CANONICAL AND Gnomad_Max_AF < 0.01 GROUP BY CNV_ID, Gene_ID)
SELECT c.SampleID, c.CNV_ID, g.Gene_ID, c.Type, g.Gene_Name, g.LOEUF FROM c JOIN g ON g.CNV_ID = c.CNV_ID"""


GTF_FEATURES_SQL = f"""
SELECT build, seqname AS Chr, feature, start, "end", strand,
       {_attr("gene_id")} AS gene_id, {_attr("gene_name")} AS gene_name,
       {_attr("gene_biotype")} AS gene_biotype, {_attr("transcript_id")} AS transcript_id,
       {_attr("transcript_biotype")} AS transcript_biotype, {_attr("transcript_source")} AS transcript_source,
       TRY_CAST(nullif({_attr("exon_number")}, '') AS BIGINT) AS exon_number,
       regexp_matches(attribute, '(?:^|;)\\s*tag\\s+"Ensembl_canonical"') AS canonical,
       regexp_matches(attribute, '(?:^|;)\\s*tag\\s+"MANE_Select"') AS mane
FROM gene_models"""

_PARTS = f"""
hits AS (
  SELECT v.CNV_ID, v.Start, v."End", v.Type, t.Transcript_ID, t.Gene_ID, t.BIOTYPE, t.CANONICAL,
         t.Strand, t.tS, t.tE,
         greatest(0, least(v."End", t.tE) - greatest(v.Start, t.tS) + 1) AS overlap_bp
  FROM variants v JOIN tx t ON t.build = 'GRCh38' AND 'chr' || t.Chr = v.Chr
   AND v.Start <= t.tE + 5000 AND v."End" >= t.tS - 5000
  WHERE v."End" - v.Start + 1 <= 100000000),
ex AS (
  SELECT {_attr("transcript_id")} AS Transcript_ID, strand, start AS s, "end" AS e
  FROM gene_models WHERE build = 'GRCh38' AND feature = 'exon'),
num AS (
  SELECT *,
    row_number() OVER w AS k, count(*) OVER (PARTITION BY Transcript_ID) AS n,
    lead(s) OVER w AS ns, lead(e) OVER w AS ne
  FROM ex
  WINDOW w AS (PARTITION BY Transcript_ID ORDER BY CASE WHEN strand = '-' THEN -s ELSE s END,
                                                   CASE WHEN strand = '-' THEN -e ELSE e END)),
parts AS (
  SELECT Transcript_ID, 'exon' AS part, k, n, s, e FROM num
  UNION ALL
  SELECT Transcript_ID, 'intron', k, n - 1,
         CASE WHEN strand <> '-' THEN e + 1 ELSE ne + 1 END,
         CASE WHEN strand <> '-' THEN ns - 1 ELSE s - 1 END
  FROM num WHERE ns IS NOT NULL
  UNION ALL
  SELECT {_attr("transcript_id")}, feature, NULL, NULL, start, "end" FROM gene_models
  WHERE build = 'GRCh38' AND feature IN ('CDS', 'five_prime_utr', 'three_prime_utr')),
flags AS (
  SELECT h.CNV_ID, h.Transcript_ID,
         min(CASE WHEN p.part = 'exon' THEN p.k END) AS elo, max(CASE WHEN p.part = 'exon' THEN p.k END) AS ehi,
         min(CASE WHEN p.part = 'intron' THEN p.k END) AS ilo, max(CASE WHEN p.part = 'intron' THEN p.k END) AS ihi,
         bool_or(p.part = 'CDS') AS cds, bool_or(p.part = 'five_prime_utr') AS utr5,
         bool_or(p.part = 'three_prime_utr') AS utr3, bool_or(p.part = 'exon') AS exon
  FROM hits h JOIN parts p ON p.Transcript_ID = h.Transcript_ID AND p.s <= h."End" AND p.e >= h.Start
  WHERE h.overlap_bp > 0 AND p.s <= p.e
  GROUP BY h.CNV_ID, h.Transcript_ID),
nex AS (SELECT Transcript_ID, count(*) AS n FROM ex GROUP BY 1),
ranges AS (
  SELECT h.CNV_ID, h.Transcript_ID,
         CASE WHEN f.elo IS NULL THEN NULL WHEN f.elo = f.ehi THEN f.elo || '/' || coalesce(x.n, 0)
              ELSE f.elo || '-' || f.ehi || '/' || coalesce(x.n, 0) END AS EXON,
         CASE WHEN coalesce(x.n, 0) <= 1 OR f.ilo IS NULL THEN NULL
              WHEN f.ilo = f.ihi THEN f.ilo || '/' || (x.n - 1)
              ELSE f.ilo || '-' || f.ihi || '/' || (x.n - 1) END AS INTRON,
         coalesce(x.n, 0) AS n_exons
  FROM (SELECT DISTINCT CNV_ID, Transcript_ID FROM hits WHERE overlap_bp > 0) h
  LEFT JOIN flags f ON f.CNV_ID = h.CNV_ID AND f.Transcript_ID = h.Transcript_ID
  LEFT JOIN nex x ON x.Transcript_ID = h.Transcript_ID)"""

EXON_INTRON_RANGES_SQL = f"""
WITH {_NORMALIZED_CALLS}, {_TRANSCRIPTS}, {_PARTS}
SELECT * FROM ranges"""

CONSEQUENCE_TERMS_SQL = f"""
WITH {_NORMALIZED_CALLS}, {_TRANSCRIPTS}, {_PARTS},
terms AS (
  SELECT h.CNV_ID, h.Transcript_ID,
    CASE WHEN h.overlap_bp = 0 THEN
           [CASE WHEN (h.Strand = '-' AND h.Start > h.tE) OR (h.Strand <> '-' AND h."End" < h.tS)
                 THEN 'upstream_gene_variant' ELSE 'downstream_gene_variant' END]
         WHEN h.Start <= h.tS AND h."End" >= h.tE THEN
           [CASE WHEN h.Type = 'DEL' THEN 'transcript_ablation' ELSE 'transcript_amplification' END]
         ELSE [CASE WHEN h.Type = 'DEL' THEN 'feature_truncation' ELSE 'feature_elongation' END,
               CASE WHEN f.cds THEN 'coding_sequence_variant' END,
               CASE WHEN f.utr5 THEN '5_prime_UTR_variant' END,
               CASE WHEN f.utr3 THEN '3_prime_UTR_variant' END,
               CASE WHEN f.exon AND coalesce(h.BIOTYPE, '') <> 'protein_coding'
                    THEN 'non_coding_transcript_exon_variant' END,
               CASE WHEN f.ilo IS NOT NULL THEN 'intron_variant' END] END AS t
  FROM hits h LEFT JOIN flags f ON f.CNV_ID = h.CNV_ID AND f.Transcript_ID = h.Transcript_ID)
SELECT CNV_ID, Transcript_ID, list_sort(list_distinct(list_filter(t, lambda x: x IS NOT NULL))) AS Consequence
FROM terms
UNION ALL
SELECT CNV_ID, NULL, ['intergenic_variant'] FROM variants
WHERE "End" - Start + 1 <= 100000000 AND CNV_ID NOT IN (SELECT CNV_ID FROM hits)"""

NATIVE_EXONIC_GENE_HITS_SQL = f"""
WITH {_NORMALIZED_CALLS}, {_TRANSCRIPTS}, {_PARTS},
j AS (
  SELECT h.CNV_ID, h.Gene_ID, h.Transcript_ID, h.BIOTYPE, r.EXON, r.n_exons,
         CAST(coalesce(nullif(regexp_extract(r.EXON, '^\\d+-(\\d+)/', 1), ''),
                       regexp_extract(r.EXON, '^(\\d+)', 1)) AS BIGINT)
         - CAST(regexp_extract(r.EXON, '^(\\d+)', 1) AS BIGINT) + 1 AS n_exons_hit
  FROM hits h JOIN ranges r ON r.CNV_ID = h.CNV_ID AND r.Transcript_ID = h.Transcript_ID
  WHERE h.CANONICAL AND h.overlap_bp > 0 AND r.EXON IS NOT NULL)
SELECT CNV_ID, Gene_ID, arg_min(BIOTYPE, Transcript_ID) AS BIOTYPE,
       arg_min(n_exons_hit, Transcript_ID) AS n_exons_hit,
       arg_min(n_exons_hit / n_exons, Transcript_ID) AS exon_fraction
FROM j GROUP BY CNV_ID, Gene_ID"""

MULTI_REGION_COVERAGE_SQL = f"""
WITH {_NORMALIZED_CALLS},
sel AS (
  SELECT Region, Chr, Start, "End" FROM genome_regions
  WHERE GenomeVersion = 'GRCh38' AND Region IN ('problematic_regions', 'PAR1', 'PAR2', 'XTR')
    AND Chr IN ({_CANONICAL})),
{_island_scan("sel", "Region, Chr", "Start", '"End"')},
isl AS (SELECT Region, Chr, min(Start) AS s, max("End") AS e FROM labelled GROUP BY Region, Chr, isl),
sh AS (
  SELECT v.CNV_ID, i.Region, sum(greatest(0, least(v."End", i.e) - greatest(v.Start, i.s))) AS shared
  FROM variants v JOIN isl i ON i.Chr = v.Chr AND i.s <= v."End" AND i.e >= v.Start GROUP BY ALL)
SELECT v.CNV_ID,
  {", ".join(f"CAST(coalesce(sum(CASE WHEN sh.Region = '{r}' THEN sh.shared END), 0) AS DOUBLE) / any_value(v.\"End\" - v.Start + 1) AS {r}_Overlap" for r in ("problematic_regions", "PAR1", "PAR2", "XTR"))}
FROM variants v LEFT JOIN sh ON sh.CNV_ID = v.CNV_ID GROUP BY v.CNV_ID"""

SAMPLE_RCNV_CARRIERS_SQL = f"""
{_ALL}
SELECT SampleID, rCNV_ID, count(*) AS n_calls, list(DISTINCT CNV_ID ORDER BY CNV_ID) AS CNV_IDs,
       max(Two_Algorithm_Overlap) AS best_support
FROM flagged WHERE rCNV_ID IS NOT NULL GROUP BY SampleID, rCNV_ID"""

_LOCI = """
c AS (
  SELECT rCNV_ID,
    replace(regexp_replace(regexp_replace(GRCh37, '^\\s+|\\s+$', '', 'g'), '^(?i)chr', ''), ',', '') AS l37,
    replace(regexp_replace(regexp_replace(GRCh38, '^\\s+|\\s+$', '', 'g'), '^(?i)chr', ''), ',', '') AS l38
  FROM rcnv_loci),
loci AS (
  SELECT rCNV_ID, 'GRCh37' AS build, l37 AS l FROM c WHERE regexp_full_match(l37, '[^:\\s]+:\\d+-\\d+')
  UNION ALL
  SELECT rCNV_ID, 'GRCh38', l38 FROM c WHERE regexp_full_match(l38, '[^:\\s]+:\\d+-\\d+')),
loci_iv AS (
  SELECT rCNV_ID, build, regexp_extract(l, '^([^:]+):', 1) AS Chr,
         CAST(regexp_extract(l, ':(\\d+)-', 1) AS BIGINT) AS Start,
         CAST(regexp_extract(l, '-(\\d+)$', 1) AS BIGINT) AS "End"
  FROM loci)"""

_CANDIDATES = f"""
{_LOCI}, {_TRANSCRIPTS},
cand AS (
  SELECT l.rCNV_ID, l.build, t.Transcript_ID, any_value(t.Gene_ID) AS Gene_ID, any_value(t.Chr) AS Chr,
         any_value(t.tS) AS Start, any_value(t.tE) AS Stop,
         max(100.0 * (least(l."End", t.tE) - greatest(l.Start, t.tS) + 1) / (t.tE - t.tS + 1)) AS OverlapPC
  FROM loci_iv l JOIN tx t ON t.build = l.build AND t.Chr = l.Chr AND t.CANONICAL
   AND t.BIOTYPE = 'protein_coding' AND t.tS <= l."End" AND t.tE >= l.Start
  WHERE 100.0 * (least(l."End", t.tE) - greatest(l.Start, t.tS) + 1) / (t.tE - t.tS + 1) > 50
  GROUP BY l.rCNV_ID, l.build, t.Transcript_ID)"""

LOCUS_GENE_CANDIDATES_SQL = f"""
WITH {_CANDIDATES}
SELECT * FROM cand"""

TRANSCRIPT_MATCH_AUDIT_SQL = f"""
WITH {_CANDIDATES},
d AS (SELECT DISTINCT build, Transcript_ID FROM cand)
SELECT build, count(*) AS total,
       count(*) FILTER (WHERE (build, Transcript_ID) IN (SELECT (build, Transcript_ID) FROM tx)) AS matched,
       count(*) - count(*) FILTER (WHERE (build, Transcript_ID) IN (SELECT (build, Transcript_ID) FROM tx))
         AS unmatched
FROM d GROUP BY build"""

GENE_SET_BUILD_SQL = f"""
WITH {_MERGED_REGIONS}, {_CANDIDATES},
civ AS (SELECT DISTINCT build, Transcript_ID, Chr, Start, Stop FROM cand),
cov AS (
  SELECT c.build, c.Transcript_ID,
         coalesce(sum(CASE WHEN m.Start IS NOT NULL
                           THEN greatest(0, least(c.Stop, m."End") - greatest(c.Start, m.Start)) END), 0)
           / (any_value(c.Stop) - any_value(c.Start) + 1) AS f
  FROM civ c LEFT JOIN merged m ON m.GenomeVersion = c.build AND m.Chr = 'chr' || c.Chr
   AND m.Start <= c.Stop AND m."End" >= c.Start
  GROUP BY c.build, c.Transcript_ID),
kept AS (SELECT c.* FROM cand c JOIN cov v ON v.build = c.build AND v.Transcript_ID = c.Transcript_ID WHERE v.f < 0.5),
sets AS (SELECT rCNV_ID, build, string_agg(DISTINCT Gene_ID, ',' ORDER BY Gene_ID) AS g FROM kept GROUP BY ALL),
locus AS (SELECT rCNV_ID, build, min(Chr || ':' || Start || '-' || "End") AS t FROM loci_iv GROUP BY ALL)
SELECT s38.rCNV_ID, l37.t AS GRCh37, l38.t AS GRCh38, s37.g AS geneset_GRCh37, s38.g AS geneset_GRCh38
FROM sets s38 JOIN sets s37 ON s37.rCNV_ID = s38.rCNV_ID AND s37.build = 'GRCh37'
LEFT JOIN locus l37 ON l37.rCNV_ID = s38.rCNV_ID AND l37.build = 'GRCh37'
LEFT JOIN locus l38 ON l38.rCNV_ID = s38.rCNV_ID AND l38.build = 'GRCh38'
WHERE s38.build = 'GRCh38' AND s38.g <> '' AND s37.g <> ''"""

REGION_CATALOG_SQL = f"""
WITH
seg AS (SELECT build, chrom, chromStart AS s, chromEnd AS e FROM region_tracks WHERE track = 'segdups'),
{_island_scan("seg", "build, chrom", "s", "e")},
segm AS (SELECT build AS b, chrom AS Chr, min(s) AS s, max(e) AS e FROM labelled
         WHERE chrom IN ({_CANONICAL}) GROUP BY build, chrom, isl),
band AS (SELECT build, chrom, chromStart AS s, chromEnd AS e FROM region_tracks
         WHERE track = 'cytoband' AND gieStain = 'acen' AND chrom IN ({_CANONICAL})),
bflag AS (SELECT *, coalesce(s > max(e) OVER (PARTITION BY build, chrom ORDER BY s
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS nw FROM band),
blab AS (SELECT *, max(CASE WHEN nw THEN s END) OVER (PARTITION BY build, chrom ORDER BY s
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i2 FROM bflag),
cen AS (SELECT build AS b, chrom AS Chr, min(s) AS s, max(e) AS e FROM blab GROUP BY build, chrom, i2),
parts AS (
  SELECT * FROM segm UNION ALL SELECT * FROM cen
  UNION ALL SELECT build, chrom, chromStart, chromEnd FROM region_tracks WHERE track = 'gap' AND type = 'telomere'
  UNION ALL SELECT build, chrom, chromStart, chromEnd FROM region_tracks
            WHERE track IN ('exclusion_list', 'low_mappability', 'false_duplication')
  UNION ALL SELECT 'GRCh38', 'chr6', 28510120, 33480577
  UNION ALL SELECT 'GRCh37', 'chr6', 28477797, 33448354),
pflag AS (SELECT *, coalesce(s > max(e) OVER (PARTITION BY b, Chr ORDER BY s
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS nw FROM parts),
plab AS (SELECT *, max(CASE WHEN nw THEN s END) OVER (PARTITION BY b, Chr ORDER BY s
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i3 FROM pflag)
SELECT Chr, min(s) AS Start, max(e) AS "End", 'problematic_regions' AS Region, b AS GenomeVersion
FROM plab GROUP BY b, Chr, i3
UNION ALL
SELECT * FROM (VALUES
  ('chrX', 10001, 2781479, 'PAR1', 'GRCh38'), ('chrX', 155701383, 156030895, 'PAR2', 'GRCh38'),
  ('chrX', 89140845, 93328068, 'XTR', 'GRCh38'), ('chrX', 60001, 2699520, 'PAR1', 'GRCh37'),
  ('chrX', 154931044, 155260560, 'PAR2', 'GRCh37'), ('chrX', 88395845, 92583067, 'XTR', 'GRCh37'))"""

# Profiled tables: flagged cnvDB and geneDB, with each column's profile kind.
_PROFILED = {
    "cnvDB": [("CNV_ID", "s"), ("SampleID", "s"), ("Chr", "s"), ("Start", "n"), ("End", "n"),
              ("Type", "s"), ("Two_Algorithm_Overlap", "n"), ("Score", "n"), ("NumProbes", "n"),
              ("Caller", "s"), ("Batch", "s"), ("called_at", "o"), ("Flags", "s"),
              ("problematic_regions_Overlap", "n"), ("rCNV_ID", "s")],
    "geneDB": [("CNV_ID", "s"), ("Location", "s"), ("Allele", "s"), ("Gene_ID", "s"),
               ("Transcript_ID", "s"), ("Consequence", "l"), ("BIOTYPE", "s"), ("CANONICAL", "b"),
               ("MANE", "s"), ("EXON", "s"), ("INTRON", "s"), ("Exon_Overlap", "n"),
               ("Transcript_Overlap", "n"), ("Gnomad_Max_AF", "n"), ("LOEUF", "n"), ("Gene_Name", "s"),
               ("Transcript_Start", "n"), ("Transcript_Stop", "n"), ("Exon_count", "n"),
               ("Transcript_problematic_regions_Overlap", "n")],
}
_SOURCE = {"cnvDB": "flagged", "geneDB": "gene_db"}
_KIND = {"n": "numeric", "s": "categorical", "b": "categorical", "l": "categorical", "o": "other"}


def _ranges_rows() -> str:
    parts = []
    for t, cols in _PROFILED.items():
        for c, k in cols:
            lo = f'CAST(min("{c}") AS DOUBLE)' if k == "n" else "CAST(NULL AS DOUBLE)"
            hi = f'CAST(max("{c}") AS DOUBLE)' if k == "n" else "CAST(NULL AS DOUBLE)"
            parts.append(f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", '{_KIND[k]}' AS kind, "
                         f"{lo} AS min_value, {hi} AS max_value, count(*) - count(\"{c}\") AS n_null "
                         f"FROM {_SOURCE[t]}")
    return "\nUNION ALL\n".join(parts)


def _value_text(c: str, k: str) -> str:
    if k == "b":
        return f'CASE WHEN "{c}" THEN \'true\' WHEN NOT "{c}" THEN \'false\' END'
    if k == "l":
        return f"""CASE WHEN "{c}" IS NOT NULL THEN '[' || array_to_string("{c}", ',') || ']' END"""
    return f'"{c}"'


def _top_rows() -> str:
    parts = []
    for t, cols in _PROFILED.items():
        for c, k in cols:
            if k in ("s", "b", "l"):
                parts.append(f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", {_value_text(c, k)} AS value "
                             f"FROM {_SOURCE[t]}")
    return "\nUNION ALL\n".join(parts)


def _hist_rows() -> str:
    parts = []
    for t, cols in _PROFILED.items():
        for c, k in cols:
            if k == "n":
                parts.append(f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", CAST(\"{c}\" AS DOUBLE) AS x "
                             f"FROM {_SOURCE[t]} WHERE \"{c}\" IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


COLUMN_RANGES_SQL = f"""
{_ALL}
{_ranges_rows()}"""

TOP_VALUES_SQL = f"""
{_ALL},
vals AS ({_top_rows()}),
value_counts AS (SELECT "table", "column", value, count(*) AS count FROM vals GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "table", "column"
                                        ORDER BY count DESC, value ASC NULLS FIRST) AS rank FROM value_counts)
SELECT "table", "column", CAST(rank AS INTEGER) AS rank, value, count FROM ranked WHERE rank <= 20"""

NUMERIC_HISTOGRAMS_SQL = f"""
{_ALL},
vals AS ({_hist_rows()}),
rng AS (SELECT "table", "column", min(x) AS lo, max(x) AS hi FROM vals GROUP BY ALL),
binned AS (
  SELECT v."table", v."column", r.lo, r.hi,
         CAST(floor((v.x - r.lo) / CASE WHEN r.hi = r.lo THEN 1.0 ELSE (r.hi - r.lo) / 50 END) AS BIGINT) AS bin
  FROM vals v JOIN rng r ON r."table" = v."table" AND r."column" = v."column")
SELECT "table", "column", bin, any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 50 AS bin_start,
       count(*) AS count
FROM binned GROUP BY "table", "column", bin"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "clean_calls": VALID_CALLS_SQL,
    "rejected_calls": REJECTED_CALLS_SQL,
    "unique_variants": UNIQUE_VARIANTS_SQL,
    "repeated_call_rows": REPEATED_CALL_ROWS_SQL,
    "merged_problem_regions": MERGED_PROBLEM_REGIONS_SQL,
    "variant_region_coverage": VARIANT_REGION_COVERAGE_SQL,
    "region_overlap_pairs": REGION_OVERLAP_PAIRS_SQL,
    "gene_set_members": GENE_SET_MEMBERS_SQL,
    "telomere_regions": TELOMERE_REGIONS_SQL,
    "problem_track_union": PROBLEM_TRACK_UNION_SQL,
    "segdup_regions": SEGDUP_REGIONS_SQL,
    "centromere_regions": CENTROMERE_REGIONS_SQL,
    "rcnv_loci_parsed": RCNV_LOCI_PARSED_SQL,
    "transcript_problem_overlap": TRANSCRIPT_PROBLEM_OVERLAP_SQL,
    "transcript_hits": TRANSCRIPT_HITS_SQL,
    "sv_sites_parsed": SV_SITES_PARSED_SQL,
    "reciprocal_frequency_matches": RECIPROCAL_MATCHES_SQL,
    "variant_max_population_af": VARIANT_MAX_AF_SQL,
    "annotation_table_formatted": ANNOTATION_TABLE_SQL,
    "gene_db_from_annotations": GENE_DB_SQL,
    "gene_set_full_matches": GENE_SET_FULL_MATCHES_SQL,
    "recurrent_flagging": RECURRENT_FLAGGING_SQL,
    "recurrent_sample_counts": RECURRENT_SAMPLE_COUNTS_SQL,
    "cnv_most_constrained_gene": CNV_MOST_CONSTRAINED_GENE_SQL,
    "gtf_features": GTF_FEATURES_SQL,
    "exon_intron_ranges": EXON_INTRON_RANGES_SQL,
    "consequence_terms": CONSEQUENCE_TERMS_SQL,
    "native_exonic_gene_hits": NATIVE_EXONIC_GENE_HITS_SQL,
    "multi_region_coverage": MULTI_REGION_COVERAGE_SQL,
    "sample_rcnv_carriers": SAMPLE_RCNV_CARRIERS_SQL,
    "locus_gene_candidates": LOCUS_GENE_CANDIDATES_SQL,
    "transcript_match_audit": TRANSCRIPT_MATCH_AUDIT_SQL,
    "gene_set_build": GENE_SET_BUILD_SQL,
    "region_catalog_build": REGION_CATALOG_SQL,
    "column_ranges": COLUMN_RANGES_SQL,
    "top_values": TOP_VALUES_SQL,
    "numeric_histograms": NUMERIC_HISTOGRAMS_SQL,
}
