"""Command line: `python -m fundamill JOB --data-dir DIR [--output-dir DIR] [job options]`."""

from fundamill.cli import main

main()
