import sys

from lumavec.cli import main

sys.exit(main())
