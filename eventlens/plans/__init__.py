"""End-to-end jobs: KPIs, marts, reports, incremental staging and upserts."""
