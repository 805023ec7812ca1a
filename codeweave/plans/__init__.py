"""End-to-end jobs: full builds, incremental runs, manifests, publishing and audits."""
