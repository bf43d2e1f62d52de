import sys

from riskstream.cli import main

sys.exit(main())
