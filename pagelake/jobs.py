"""Registry of jobs by name. Each takes a SparkSession and, if it reads data, a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pagelake.analytics import (
    curricula,
    identity,
    prerequisites,
    professors,
    requirements,
    search,
)
from pagelake.extraction import site_pages, web_pages
from pagelake.learning import electives, levels, selectors, topics
from pagelake.maintenance import (
    compaction,
    consistent_catalog,
    history,
    merges,
    publishing,
    quarantine,
    recrawl,
    relational_model,
)
from pagelake.monitoring import failures, links, loads, traffic
from pagelake.plans import crawl, load, page_types, scraped, strict
from pagelake.quality import consistency, layout, rules
from pagelake.streaming import ingest, live_tables

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        crawl.crawl_web,
        crawl.crawl_site,
        crawl.fetch_pages,
        load.initialize_catalog,
        load.build_catalog,
        load.load_study_programs,
        load.load_curricula,
        load.load_courses,
        load.catalog_rejects,
        page_types.load_custom_page_type,
        scraped.repair_course_codes,
        scraped.conform_scraped_rows,
        scraped.course_headers,
        scraped.follow_course_links,
        strict.strict_catalog_load,
        site_pages.course_details,
        site_pages.course_extra_fields,
        site_pages.extract_section_rows,
        site_pages.extract_from_sql,
        web_pages.extract_records,
        web_pages.extract_fields,
        web_pages.extract_links,
        ingest.stream_courses,
        ingest.stream_curricula,
        ingest.stream_course_headers,
        ingest.stream_fetch_courses,
        live_tables.stream_upsert_course_details,
        live_tables.stream_pending_courses,
        live_tables.stream_fetch_health,
        compaction.compact_page_store,
        compaction.compact_curricula,
        history.course_history,
        history.curriculum_changes,
        history.curricula_as_of,
        history.changed_course_pages,
        merges.upsert_courses,
        merges.refresh_curricula,
        merges.sync_study_programs,
        publishing.publish_wide_catalog,
        publishing.export_program_documents,
        consistent_catalog.publish_consistent_catalog,
        relational_model.normalize_catalog,
        quarantine.replay_rejected_courses,
        recrawl.recrawl_courses,
        consistency.orphan_rows,
        consistency.course_code_conflicts,
        consistency.header_page_mismatches,
        layout.selector_coverage,
        layout.shifted_course_tables,
        rules.check_catalog_rules,
        rules.duplicate_keys,
        failures.crawl_outages,
        failures.broken_link_repairs,
        failures.unstored_fetches,
        links.dead_links,
        links.recrawl_frontier,
        links.crawl_link_depth,
        loads.load_counts_by_run,
        loads.approx_distinct_courses,
        loads.approx_hot_links,
        traffic.request_outcomes,
        traffic.redundant_requests,
        traffic.peak_concurrency,
        traffic.approx_fetch_latency,
        curricula.program_semester_plan,
        curricula.course_reach,
        curricula.catalog_rollup,
        curricula.program_overlap,
        identity.course_identity_groups,
        prerequisites.prerequisite_edges,
        prerequisites.prerequisite_closure,
        prerequisites.prerequisite_levels,
        prerequisites.prerequisite_order_check,
        professors.professor_workload,
        professors.co_teaching_pairs,
        professors.professor_directory,
        requirements.prerequisite_rules,
        requirements.unmet_prerequisite_rules,
        search.course_search_index,
        electives.recommend_electives,
        levels.predict_course_level,
        selectors.relearn_selectors,
        selectors.recover_course_details,
        topics.course_topics,
    )
}
