"""Row-level column expressions. None of them triggers a shuffle."""
