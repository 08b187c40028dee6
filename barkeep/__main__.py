import sys

from barkeep.cli import main

sys.exit(main())
