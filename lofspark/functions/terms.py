"""Fixed vocabularies used by the annotation and LoF logic.

These lists must match the annotator's own vocabulary exactly, so they are
written out here as plain text in their natural order.
"""

# Chromosomes of a human exome cohort, in processing and report order.
CHROMOSOMES = [str(i) for i in range(1, 23)] + ["X", "Y"]

# Record width of the annotation field list the cohort was annotated with.
VEP_WIDTH = 45

# LoF-plugin annotation prefixes that may follow an unescaped comma inside a
# record (LoF_filter / LoF_flags / LoF_info values).
REPAIR_PREFIXES = [
    "PHYLOCSF_",
    "NON_CAN_SPLICE",
    "NAGNAG_SITE",
    "SINGLE_EXON",
    "GERP_DIST",
    "BP_DIST",
    "DIST_FROM_LAST_EXON",
    "50_BP_RULE",
    "PERCENTILE:",
    "ANN_ORF:",
    "MAX_ORF:",
    "INTRON_SIZE:",
    "DE_NOVO_DONOR",
]

# LoF-plugin filter names that may be joined by an unescaped comma.
LOF_FILTER_NAMES = [
    "END_TRUNC",
    "INCOMPLETE_CDS",
    "EXON_INTRON_UNDEF",
    "SMALL_INTRON",
    "ANC_ALLELE",
    "NON_DONOR_DISRUPTING",
    "NON_ACCEPTOR_DISRUPTING",
    "RESCUE_DONOR",
    "RESCUE_ACCEPTOR",
    "GC_TO_GT_DONOR",
    "5UTR_SPLICE",
    "3UTR_SPLICE",
]

# Consequence terms from most to least severe, after the annotator's
# severity order. Terms not listed here are ignored when ranking.
CONSEQUENCE_ORDER = [
    "transcript_ablation",
    "splice_acceptor_variant",
    "splice_donor_variant",
    "stop_gained",
    "frameshift_variant",
    "stop_lost",
    "start_lost",
    "transcript_amplification",
    "inframe_insertion",
    "inframe_deletion",
    "missense_variant",
    "protein_altering_variant",
    "splice_region_variant",
    "incomplete_terminal_codon_variant",
    "start_retained_variant",
    "stop_retained_variant",
    "synonymous_variant",
    "coding_sequence_variant",
    "mature_miRNA_variant",
    "5_prime_UTR_variant",
    "3_prime_UTR_variant",
    "non_coding_transcript_exon_variant",
    "intron_variant",
    "NMD_transcript_variant",
    "non_coding_transcript_variant",
    "upstream_gene_variant",
    "downstream_gene_variant",
    "TFBS_ablation",
    "TFBS_amplification",
    "TF_binding_site_variant",
    "regulatory_region_ablation",
    "regulatory_region_amplification",
    "feature_elongation",
    "regulatory_region_variant",
    "feature_truncation",
    "intergenic_variant",
]

# Most severe terms that make a transcript consequence loss-of-function.
LOF_TERMS = [
    "splice_acceptor_variant",
    "splice_donor_variant",
    "stop_gained",
    "frameshift_variant",
]

# Feature types and the nested array each one is routed to.
FEATURE_ARRAYS = {
    "Transcript": "transcript_consequences",
    "RegulatoryFeature": "regulatory_feature_consequences",
    "MotifFeature": "motif_feature_consequences",
    "Intergenic": "intergenic_consequences",
}

# Feature id field name each routed record gets (intergenic keeps 'feature').
FEATURE_ID_NAMES = {
    "Transcript": "transcript_feature_id",
    "RegulatoryFeature": "regulatory_feature_id",
    "MotifFeature": "motif_feature_id",
}

# Annotation fields cast to 32-bit integers; blank becomes null.
INT_FIELDS = [
    "allele_num",
    "distance",
    "gene_pheno",
    "hgvs_offset",
    "minimised",
    "strand",
    "tsl",
    "motif_pos",
]

# Fields dropped from non-transcript records.
TRANSCRIPT_ONLY_FIELDS = ["polyphen", "sift", "protein_position", "cds_position", "cdna_position"]

# Renames applied to transcript records.
TRANSCRIPT_RENAMES = {
    "ensp": "protein_id",
    "gene": "gene_id",
    "symbol": "gene_symbol",
    "symbol_source": "gene_symbol_source",
}

# PolyPhen labels from most to least damaging, used as a ranking tie-break.
POLYPHEN_ORDER = ["probably_damaging", "possibly_damaging", "benign"]

# Allele-count bins of the LoF frequency spectrum.
AC_BINS = ["0", "1", "2", "3-10", "11-100", ">100"]
