"""Command-line interface: :mod:`.options` defines the arguments and :mod:`.commands` implements the commands."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pulselake.cli.commands import WarehouseNotFoundError
from pulselake.cli.options import parse
from pulselake.quality.rules import ChecksFailed


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if required checks fail and 2 for invalid arguments."""
    options = parse(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pulselake").setLevel(logging.INFO)
    try:
        options.command(options)
    except ChecksFailed as error:
        print(f"failed checks: {error}", file=sys.stderr)
        return 1
    except WarehouseNotFoundError as error:
        print(error, file=sys.stderr)
        return 2
    return 0
