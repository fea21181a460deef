import sys

from returnrisk.cli import main

sys.exit(main())
