"""Table loading, record parsing and file readers and writers."""
