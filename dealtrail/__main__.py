import sys

from dealtrail.cli import main

sys.exit(main())
