"""Raw tables, the stored tables (chart, quarantine, versioned releases, snapshots) and
stored web pages with their parsers."""
