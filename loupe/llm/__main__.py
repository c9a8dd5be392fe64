"""Run a corpus job from the command line: ``python -m loupe.llm <job> <data_dir> [options]``."""

from loupe.__main__ import main
from loupe.llm import jobs

JOBS = (
    jobs.document_contamination,
    jobs.document_licenses,
    jobs.document_line_dedup,
    jobs.document_personal_data,
    jobs.document_quality_rules,
    jobs.document_quality_scores,
    jobs.document_simhash_groups,
    jobs.document_source_mix,
    jobs.document_substring_dedup,
    jobs.page_archive,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
