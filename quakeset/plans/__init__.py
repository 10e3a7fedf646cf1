"""End-to-end jobs: one per archive source, the manifest job, the archive and its reports."""
