import sys

from cardsift.cli import main

sys.exit(main())
