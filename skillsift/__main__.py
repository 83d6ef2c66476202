import sys

from skillsift.cli import main

sys.exit(main())
