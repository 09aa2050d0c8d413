"""Table writers: detail, partials, verdicts, alert snapshots, wide-column cells."""
